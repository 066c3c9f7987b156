"""Loading raw exports of the directory: identities, grants, entitlements and wanted access.

Every export is read with its declared schema and each row gets an outcome: ``accepted``, or the first
check that it failed. Rows are stored unchanged, one table per entity with a folder per outcome, so
rejected rows stay in quarantine beside the accepted ones. All entities of a load are published
together, and a reload takes the place of the earlier load.
"""

from __future__ import annotations

import json
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.sources.publication import publish_tables, published_table
from grantlens.sources.extracts import export_options
from grantlens.sources.schemas import TABLE_SCHEMAS

#: Entity of an export: the table that it fills and the columns that must not be null.
ENTITIES = {
    "identities": ("identity_history", ["identity_id", "valid_from"]),
    "grants": ("grant_history", ["account_id", "entitlement_source", "entitlement_id", "valid_from"]),
    "entitlements": ("entitlements", ["source", "entitlement_id"]),
    "wanted_access": ("wanted_access", ["identity_id", "source", "entitlement_id", "valid_from"]),
}


def is_well_formed_json(text: Column) -> Column:
    """True for text that is exactly one JSON value; NaN, repeated values and text after the value are
    not. Spark's own JSON functions stop reading after the first value."""
    def refuse(constant):
        raise ValueError(constant)

    @F.arrow_udf("boolean")
    def parses(texts: pa.Array) -> pa.Array:
        def one(value):
            try:
                json.loads(value, parse_constant=refuse, parse_int=str, parse_float=str)
            except (ValueError, RecursionError):
                return False
            return True

        return pa.array([None if t is None else one(t) for t in texts.to_pylist()], pa.bool_())

    return parses(text)


def with_outcome(rows: DataFrame, required: list[str]) -> DataFrame:
    """``rows`` with their ``outcome``: the first failed check, or ``accepted``."""
    checks = [("missing_key", reduce(Column.__or__, [F.col(c).isNull() for c in required]))]
    if "valid_to" in rows.columns:
        checks.append(("reversed_interval", F.col("valid_to") < F.col("valid_from")))
    if "attributes" in rows.columns:
        checks.append(("malformed_attributes", ~is_well_formed_json(F.col("attributes"))))
    failed = [F.when(condition, F.lit(name)) for name, condition in checks]
    return rows.withColumn("outcome", F.coalesce(*failed, F.lit("accepted")))


def read_export(spark: SparkSession, landing: str, entity: str, fmt: str) -> DataFrame:
    """The export files of one entity under ``landing``, with the declared columns."""
    return (spark.read.schema(TABLE_SCHEMAS[ENTITIES[entity][0]]).options(**export_options(fmt))
            .format(fmt).load(f"{landing}/{entity}"))


def load_directory_exports(spark: SparkSession, landing: str, workspace: str, fmt: str = "parquet") -> DataFrame:
    """Checks and stores all exports under ``landing``; returns the rows per entity and outcome, counted
    in what was stored."""
    folder = publish_tables(spark, workspace, {
        entity: with_outcome(read_export(spark, landing, entity, fmt), required)
        for entity, (_, required) in ENTITIES.items()}, partition_by="outcome")
    counts = [spark.read.schema("outcome string").parquet(f"{folder}/{entity}")
              .groupBy(F.lit(entity).alias("entity"), "outcome").agg(F.count(F.lit(1)).alias("row_count"))
              for entity in ENTITIES]
    return reduce(DataFrame.unionByName, counts)


def accepted_rows(spark: SparkSession, workspace: str, entity: str) -> DataFrame:
    """The accepted rows of the newest load."""
    return published_table(spark, workspace, entity).where("outcome = 'accepted'").drop("outcome")


def quarantined_rows(spark: SparkSession, workspace: str, entity: str) -> DataFrame:
    """The rejected rows of the newest load, with the check that they failed in ``outcome``."""
    return published_table(spark, workspace, entity).where("outcome != 'accepted'")
