"""Data-quality reports over the raw histories and references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.sources.warehouse import Warehouse

HISTORY_KEYS = {
    "identity_history": ["identity_id"],
    "account_history": ["account_id"],
    "grant_history": ["account_id", "entitlement_source", "entitlement_id"],
    "wanted_access": ["identity_id", "source", "entitlement_id"],
}


def overlapping_pairs(rows: DataFrame, key: list[str]) -> DataFrame:
    """Number of unordered pairs of rows of one key whose ``[valid_from, valid_to)`` intersect
    (NULL ``valid_to`` unbounded), without forming the pairs.

    A sweep over each key's start and end events: ends sort before starts at equal times (the
    intervals are half-open), and each start meets the intervals already open, so every
    overlapping pair is counted once, when its later interval starts. The window is partitioned by
    the key, whose rows are few.
    """
    starts = rows.select(*key, F.col("valid_from").alias("_t"), F.lit(1).alias("_kind"),
                         F.lit(1).alias("_delta"))
    ends = rows.where(F.col("valid_to").isNotNull()).select(
        *key, F.col("valid_to").alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_delta"))
    w = (Window.partitionBy(*key).orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = starts.unionByName(ends).withColumn("_open", F.sum("_delta").over(w))
    return (events.where(F.col("_kind") == 1)
            .agg(F.coalesce(F.sum(F.col("_open") - 1), F.lit(0)).cast("bigint")
                 .alias("overlapping_pairs")))


def history_integrity_report(wh: Warehouse) -> DataFrame:
    """Per history table: rows, repeated rows, empty and reversed intervals, and overlapping pairs
    among distinct proper rows of one key."""
    reports = []
    for name, key in HISTORY_KEYS.items():
        df = wh.table(name)
        tag = F.lit(name).alias("table_name")
        counts = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("valid_to") == F.col("valid_from")).alias("empty_intervals"),
            F.count_if(F.col("valid_to") < F.col("valid_from")).alias("reversed_intervals")
        ).select(tag, "*")
        distinct = df.distinct()
        distinct_count = distinct.agg(F.count(F.lit(1)).alias("_distinct")).select(tag, "*")
        proper = distinct.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
        pairs = overlapping_pairs(proper, key).select(tag, "*")
        reports.append(
            counts.join(distinct_count, "table_name").join(pairs, "table_name").select(
                "table_name", F.col("total_rows").cast("bigint"),
                (F.col("total_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
                F.col("empty_intervals").cast("bigint"), F.col("reversed_intervals").cast("bigint"),
                "overlapping_pairs"))
    out = reports[0]
    for more in reports[1:]:
        out = out.unionByName(more)
    return out


def dangling_references(wh: Warehouse) -> DataFrame:
    """Distinct values that reference nothing, per check; 'known' means present in any row of the
    target table at any time. Seven rows, zeros included."""
    accounts = wh.account_history.select("account_id").distinct()
    identities = wh.identity_history.select("identity_id").distinct()
    catalog = wh.entitlements.select("source", "entitlement_id").distinct()
    units = wh.org_units.select("org_unit_id").distinct()

    def count(name: str, values: DataFrame, target: DataFrame, on) -> DataFrame:
        return (values.distinct().join(target, on, "left_anti")
                .agg(F.count(F.lit(1)).cast("bigint").alias("dangling_count"))
                .select(F.lit(name).alias("check_name"), "dangling_count"))

    grants = wh.grant_history
    links = wh.entitlement_links
    checks = [
        count("grant_account", grants.select("account_id"), accounts, "account_id"),
        count("grant_entitlement",
              grants.select(F.col("entitlement_source").alias("source"), "entitlement_id"),
              catalog, ["source", "entitlement_id"]),
        count("account_owner",
              wh.account_history.where(F.col("identity_id").isNotNull()).select("identity_id"),
              identities, "identity_id"),
        count("manager",
              wh.identity_history.where(F.col("manager_id").isNotNull())
              .select(F.col("manager_id").alias("identity_id")), identities, "identity_id"),
        count("org_unit",
              wh.identity_history.where(F.col("org_unit_id").isNotNull()).select("org_unit_id"),
              units, "org_unit_id"),
        count("link_parent",
              links.select("source", F.col("parent_entitlement_id").alias("entitlement_id")),
              catalog, ["source", "entitlement_id"]),
        count("link_child",
              links.select("source", F.col("child_entitlement_id").alias("entitlement_id")),
              catalog, ["source", "entitlement_id"]),
    ]
    out = checks[0]
    for more in checks[1:]:
        out = out.unionByName(more)
    return out
