"""Access to the warehouse tables as lazily read DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from grantlens.sources.schemas import TABLE_SCHEMAS


class Warehouse:
    """The identity and access tables stored under one folder, one Parquet dataset per table.

    Each table is read on first use with its declared schema; nothing is scanned until an action
    runs, so column pruning and filter pushdown reach the Parquet reader.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}.{self.fmt}" if self.fmt == "parquet" else f"{self.root}/{name}"
        return self.spark.read.schema(TABLE_SCHEMAS[name]).format(self.fmt).load(path)

    @cached_property
    def identity_history(self) -> DataFrame:
        return self.table("identity_history")

    @cached_property
    def account_history(self) -> DataFrame:
        return self.table("account_history")

    @cached_property
    def grant_history(self) -> DataFrame:
        return self.table("grant_history")

    @cached_property
    def wanted_access(self) -> DataFrame:
        return self.table("wanted_access")

    @cached_property
    def entitlements(self) -> DataFrame:
        return self.table("entitlements")

    @cached_property
    def entitlement_links(self) -> DataFrame:
        return self.table("entitlement_links")

    @cached_property
    def app_mappings(self) -> DataFrame:
        return self.table("app_mappings")

    @cached_property
    def org_units(self) -> DataFrame:
        return self.table("org_units")

    @cached_property
    def extract_runs(self) -> DataFrame:
        return self.table("extract_runs")

    @cached_property
    def account_extracts(self) -> DataFrame:
        return self.table("account_extracts")


class FrameWarehouse(Warehouse):
    """A warehouse whose tables are given DataFrames, for tests and for callers that already hold
    the tables (for example read from a database)."""

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        super().__init__(spark, root="")
        self._frames = frames

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = TABLE_SCHEMAS[name]
            return self.spark.createDataFrame([], schema)
        return self._frames[name]
