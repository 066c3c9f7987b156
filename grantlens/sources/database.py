"""Reading warehouse relations from a SQL database over JDBC, in parallel partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_relation(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """One relation; with a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one full scan through one task."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties)


def load_relations_from_database(spark: SparkSession, url: str, properties: dict[str, str],
                                 tables: dict[str, dict] | None = None) -> dict[str, DataFrame]:
    """The identity, account, entitlement and grant relations, each with its own partitioning
    options (``partition_column``, ``lower_bound``, ``upper_bound``, ``num_partitions``)."""
    wanted = tables or {name: {} for name in (
        "identity_history", "account_history", "entitlements", "grant_history")}
    return {name: read_relation(spark, url, name, properties, **opts) for name, opts in wanted.items()}
