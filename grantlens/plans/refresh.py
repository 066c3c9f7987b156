"""The batch refresh: enriched catalog, published serving views, daily policy snapshots, the reports
read from them and the triage list, each step safe to re-run and to resume.

Storage layout under an output root:

* ``snapshots/<table>/snapshot_date=YYYY-MM-DD/`` - daily tables. A day is replaced whole, so re-running
  it adds nothing; a log records every finished day of a run, and a resumed run goes on after them. Days
  repeat nearly the same rows of long ids, so they are stored as Zstandard, a third smaller than Snappy.
* ``serving``, ``catalog`` and ``policy_reports`` - workspaces of ``publication``, whose readers always
  see one whole publication.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions.temporal import days_in_range, dt, end_of_day
from grantlens.operators import access, catalog, directory, hierarchy, policy
from grantlens.sources.publication import path_exists, publish_tables, published_table
from grantlens.session import work_dir
from grantlens.sources.warehouse import Warehouse

_DAILY = "identity_id string, account_id string, source string, entitlement_id string, snapshot_date date"
SNAPSHOT_SCHEMAS = {
    "actual_entitlements_daily": _DAILY,
    "unapproved_entitlements_daily": _DAILY,
    "unapproved_entitlements_timeseries":
        "source string, unapproved_entitlement_count bigint, snapshot_date date",
}
SNAPSHOT_CODEC = "zstd"
SERVING = "access_serving"
REPORTS = "policy_reports"


def publish_serving_views(wh: Warehouse, workspace: str, today: date, name: str = SERVING) -> DataFrame:
    """Publishes the six current-state views under ``workspace``, readable as ``name.<view>``, and
    reports their stored sizes."""
    at = end_of_day(today)
    views = {
        "active_identities": directory.active_identities(wh, at),
        "current_accounts": directory.current_accounts(wh, at),
        "orphaned_accounts": directory.orphaned_accounts(wh, at),
        "entitlement_list": catalog.entitlement_list(wh),
        "entitlement_relations": catalog.entitlement_relations(wh),
        "identity_entitlements": access.identity_entitlements(wh, at),
    }
    folder = publish_tables(wh.spark, workspace, views, name)
    sizes = [wh.spark.read.parquet(f"{folder}/{view}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(view).alias("view_name"), "row_count") for view in views]
    out = sizes[0]
    for more in sizes[1:]:
        out = out.unionByName(more)
    return out


# Daily snapshots -----------------------------------------------------------------------------

def _finished_days(spark: SparkSession, log_path: str, run_id: str) -> set[date]:
    if not path_exists(spark, log_path):
        return set()
    done = spark.read.parquet(log_path).where(F.col("run_id") == run_id).select("day").collect()
    return {r[0] for r in done}


def materialize_policy_snapshots(wh: Warehouse, root: str, start: date, end: date,
                                 policy_source: str, run_id: str | None = None,
                                 days_per_scan: int = 14) -> DataFrame:
    """Write or backfill the three daily snapshot tables for ``start``..``end``.

    Pass the ``run_id`` of a stopped run to resume it from its first unfinished day; a new ``run_id``
    recomputes every requested day. Days outside the range are untouched. Access is worked out for
    ``days_per_scan`` days at a time, which share one scan of the histories, kept as one row with the
    days it was held and unapproved, and then stored day by day. Returns the stored per-source time series for the range.
    """
    spark = wh.spark
    run_id = run_id or uuid.uuid4().hex
    log_path = f"{root}/_finished_days"
    done = _finished_days(spark, log_path, run_id)
    days = [d for d in days_in_range(start, end) if d not in done]
    for i in range(0, len(days), days_per_scan):
        chunk = days[i:i + days_per_scan]
        staged = work_dir(spark, "snapshot-days")
        held = policy.held_days(wh, chunk[0], chunk[-1], policy_source)
        policy.with_unapproved_days(held, wh, chunk[0], chunk[-1]).write.parquet(staged, compression=SNAPSHOT_CODEC)
        access_days = spark.read.parquet(staged)
        for day in chunk:
            actual, unapproved = (
                access_days.where(F.array_contains(days, dt(day)))
                .select(dt(day).alias("snapshot_date"), "identity_id", "account_id", "source", "entitlement_id")
                for days in ("held", "unapproved"))
            tables = {"actual_entitlements_daily": actual,
                      "unapproved_entitlements_daily": unapproved,
                      "unapproved_entitlements_timeseries": policy.unapproved_entitlements_timeseries(unapproved)}
            for name, rows in tables.items():
                (rows.drop("snapshot_date")
                 .write.mode("overwrite").parquet(f"{root}/snapshots/{name}/snapshot_date={day.isoformat()}",
                                                  compression=SNAPSHOT_CODEC))
            spark.createDataFrame([(run_id, day)], "run_id string, day date").withColumn(
                "finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log_path)
    return read_snapshot(spark, root, "unapproved_entitlements_timeseries", start, end).select(
        "snapshot_date", "source", "unapproved_entitlement_count")


def read_snapshot(spark: SparkSession, root: str, table: str, start: date, end: date) -> DataFrame:
    """Stored rows of one snapshot table for a range, none if nothing is stored; the date filter prunes
    partitions."""
    path = f"{root}/snapshots/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SNAPSHOT_SCHEMAS[table])
    return (spark.read.schema(SNAPSHOT_SCHEMAS[table]).parquet(path)
            .where(F.col("snapshot_date").between(dt(start), dt(end))))


def newest_day(snapshot: DataFrame) -> DataFrame:
    """The rows of the newest day that has any. The day is found from the partitions' row counts, and only
    its partition is read afterwards."""
    day = snapshot.agg(F.max("snapshot_date")).first()[0]
    return snapshot if day is None else snapshot.where(F.col("snapshot_date") == dt(day))


# Reports from stored snapshots ---------------------------------------------------------------

def refresh_policy_reports(spark: SparkSession, root: str, start: date, end: date,
                           active: DataFrame, name: str = REPORTS) -> DataFrame:
    """Publishes all policy coverage reports for a range of days, worked out from the stored daily
    snapshots under ``root`` alone, and returns the daily coverage.

    Days without stored access do not appear. ``active`` labels the people on the triage list; access
    and approvals are as they were when their day was stored. The reports are readable as
    ``name.<report>``.
    """
    actual, unapproved, series = (read_snapshot(spark, root, table, start, end) for table in SNAPSHOT_SCHEMAS)
    latest = newest_day(unapproved)
    folder = publish_tables(spark, f"{root}/policy_reports", {
        "policy_coverage_daily": policy.coverage_by_day(actual, unapproved),
        "affected_identities_latest": policy.affected_identities_latest(latest),
        "unapproved_entitlements_latest": policy.unapproved_entitlements_latest(latest),
        "unapproved_by_source_latest": policy.unapproved_by_source_latest(latest),
        "unapproved_identities_latest": policy.unapproved_identities_latest(latest, active),
        "granted_vs_unapproved_trend": policy.granted_vs_unapproved_trend(actual, series),
        "unapproved_rate_trend": policy.unapproved_rate_trend(actual, unapproved),
        "unapproved_by_source_trend": policy.unapproved_by_source_trend(series),
    }, name)
    return spark.read.parquet(f"{folder}/policy_coverage_daily")


# The whole refresh ---------------------------------------------------------------------------

def refresh_access_warehouse(wh: Warehouse, root: str, today: date, start: date, end: date,
                             policy_source: str, run_id: str | None = None) -> DataFrame:
    """Enrich the catalog, publish the serving views, materialize the daily snapshots and publish the
    policy reports; returns the triage list of people with unapproved access as published."""
    spark = wh.spark
    publish_tables(spark, f"{root}/catalog", {"map_applications": catalog.map_applications(wh),
                                              "org_unit_paths": hierarchy.org_unit_paths(wh)}, "access_catalog")
    publish_serving_views(wh, f"{root}/serving", today)
    materialize_policy_snapshots(wh, root, start, end, policy_source, run_id)
    refresh_policy_reports(spark, root, start, end,
                           published_table(spark, f"{root}/serving", "active_identities"))
    return published_table(spark, f"{root}/policy_reports", "unapproved_identities_latest")
