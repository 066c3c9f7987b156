"""People and accounts: current versions, rosters, stale and unowned accounts, account linking.

"Current" means the version in force at an instant: among a key's rows valid then, the one with
the latest ``valid_from`` (rows equal in key and ``valid_from`` are copies of each other).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.temporal import (
    as_date,
    distinct_instants,
    end_of_day,
    instants_in_force,
    start_of_day,
    ts,
    valid_at,
    valid_during,
)
from grantlens.functions.text import contains_ignore_case, normalized_email
from grantlens.functions.graph import walk_up
from grantlens.sources.warehouse import Warehouse

ACCOUNT_COLUMNS = ["account_id", "source", "username", "email", "identity_id", "status",
                   "created_at", "last_login_at", "disabled_at"]
ACTIVE_IDENTITY_COLUMNS = ["identity_id", "identity_kind", "display_name", "email", "department",
                           "job_title", "manager_id", "manager_name", "org_unit_id", "hire_date"]
ROSTER_COLUMNS = ["identity_id", "identity_kind", "display_name", "email", "department",
                  "job_title", "manager_name", "hire_date"]
STALE_COLUMNS = ["account_id", "username", "source", "status", "created_at", "last_login_at"]


def versions_during(history: DataFrame, keys: Sequence[str],
                    instants: Sequence[datetime]) -> DataFrame:
    """The versions of each key in force at some of the instants, each with the array ``instants`` of
    those at which it was the current one. A version stays one row, however many instants it covers."""
    points = distinct_instants(instants)
    latest_first = Window.partitionBy(*keys).orderBy(F.col("valid_from").desc())
    later = F.flatten(F.collect_list("instants").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)))
    return (history.where(valid_during(points[0], points[-1]))
            .withColumn("instants", instants_in_force(points)).where(F.size("instants") > 0)
            .withColumn("instants", F.array_except("instants", later)).where(F.size("instants") > 0))


def versions_at(history: DataFrame, keys: Sequence[str],
                instants: Sequence[datetime]) -> DataFrame:
    """The version of each key in force at each instant, tagged ``as_of``.

    The scan is first narrowed to rows overlapping the instants (pushed to Parquet). With several
    instants each row is expanded only to the instants it covers. The latest ``valid_from`` per
    (key, instant) is kept with ``row_number() = 1``, which Spark plans as a per-partition group
    limit before the shuffle, so a key never ships more than one row per map task.
    """
    points = distinct_instants(instants)
    rows = history.where(valid_during(points[0], points[-1]))
    if len(points) == 1:
        rows = rows.where(valid_at(ts(points[0]))).withColumn("as_of", ts(points[0]))
    else:
        rows = rows.withColumn("as_of", F.explode(instants_in_force(points)))
    w = Window.partitionBy(*keys, "as_of").orderBy(F.col("valid_from").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_identities(wh: Warehouse, at: datetime) -> DataFrame:
    return versions_at(wh.identity_history, ["identity_id"], [at])


def current_accounts(wh: Warehouse, at: datetime) -> DataFrame:
    """Current version of every account, whatever its status."""
    return versions_at(wh.account_history, ["account_id"], [at]).select(*ACCOUNT_COLUMNS)


def active_identities(wh: Warehouse, at: datetime) -> DataFrame:
    """Identities whose current version is ``active``, with the current display name of their
    manager (whatever the manager's status; NULL when the manager has no current version).

    The manager lookup joins on ``manager_id``, which is heavily skewed (a few executives manage
    people everywhere); the lookup side has one row per key, and adaptive execution splits the
    skewed partitions of the probe side.
    """
    cur = current_identities(wh, at)
    managers = cur.select(F.col("identity_id").alias("manager_id"),
                          F.col("display_name").alias("manager_name"))
    return (cur.where(F.col("employment_status") == "active")
            .join(managers, "manager_id", "left")
            .select(*ACTIVE_IDENTITY_COLUMNS))


def orphaned_accounts(wh: Warehouse, at: datetime) -> DataFrame:
    """Current ``active`` accounts whose owner is NULL or has no identity row in force. An owner in
    any employment status counts as a link; no email matching is done here."""
    live = wh.identity_history.where(valid_at(ts(at))).select("identity_id")
    return (current_accounts(wh, at).where(F.col("status") == "active")
            .join(live, "identity_id", "left_anti")
            .select(*ACCOUNT_COLUMNS))


def active_humans_count(wh: Warehouse, at: datetime) -> DataFrame:
    return (active_identities(wh, at).where(F.col("identity_kind") == "human")
            .agg(F.count(F.lit(1)).alias("count")))


def humans_by_department(wh: Warehouse, at: datetime) -> DataFrame:
    """Active humans per department as stored (NULL is a group). The department column keeps the
    name ``org_unit_id`` that dashboards already bind to."""
    return (active_identities(wh, at).where(F.col("identity_kind") == "human")
            .groupBy(F.col("department").alias("org_unit_id"))
            .agg(F.count(F.lit(1)).alias("humans"))
            .orderBy(F.col("humans").desc()))


def identity_roster(wh: Warehouse, at: datetime) -> DataFrame:
    """Active humans, newest hires first (unknown hire dates lead)."""
    return (active_identities(wh, at).where(F.col("identity_kind") == "human")
            .select(*ROSTER_COLUMNS)
            .orderBy(F.col("hire_date").desc_nulls_first()))


def roster_search(wh: Warehouse, at: datetime, name: str | None = None,
                  departments: Sequence[str] | None = None) -> DataFrame:
    """The roster narrowed by a literal, case-insensitive name substring and a department list
    (an empty list matches nothing; ``None`` does not filter)."""
    rows = (active_identities(wh, at).where(F.col("identity_kind") == "human")
            .select(*ROSTER_COLUMNS))
    if name is not None:
        rows = rows.where(contains_ignore_case("display_name", name))
    if departments is not None:
        rows = rows.where(F.col("department").isin(list(departments)) if departments
                          else F.lit(False))
    return rows.orderBy(F.col("hire_date").desc_nulls_first())


def stale_accounts(wh: Warehouse, today: date, days: int = 7) -> DataFrame:
    """Current ``active`` accounts, not disabled, whose last login is before midnight starting
    ``today - days``. Accounts that never logged in are not stale."""
    cutoff = start_of_day(as_date(today) - timedelta(days=days))
    return (current_accounts(wh, end_of_day(today))
            .where((F.col("status") == "active") & F.col("disabled_at").isNull()
                   & F.col("last_login_at").isNotNull() & (F.col("last_login_at") < ts(cutoff)))
            .select(*STALE_COLUMNS)
            .orderBy(F.col("last_login_at").asc_nulls_last(), F.col("username").asc_nulls_last()))


def stale_accounts_search(wh: Warehouse, today: date, days: int = 7,
                          username: str | None = None, sources: Sequence[str] | None = None,
                          statuses: Sequence[str] | None = None) -> DataFrame:
    rows = stale_accounts(wh, today, days)
    if username is not None:
        rows = rows.where(contains_ignore_case("username", username))
    for column, values in (("source", sources), ("status", statuses)):
        if values is not None:
            rows = rows.where(F.col(column).isin(list(values)) if values else F.lit(False))
    return rows.orderBy(F.col("last_login_at").asc_nulls_last(), F.col("username").asc_nulls_last())


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count"))


def distinct_sorted(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values, in byte order."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def identity_info(wh: Warehouse, at: datetime, email: str) -> DataFrame:
    """Profile card of the active identity with exactly this email (lowest id if several)."""
    return (active_identities(wh, at).where(F.col("email") == email)
            .orderBy("identity_id").limit(1)
            .select(F.col("display_name").alias("name"), "department",
                    F.col("job_title").alias("title"), F.col("manager_name").alias("manager")))


def link_accounts(wh: Warehouse, at: datetime) -> DataFrame:
    """Reconcile each current account to an owner: its explicit ``identity_id`` when set, else the
    only identity in force whose normalized email equals the account's; else none.

    The email index is aggregated to one row per email before the join, so shared no-reply
    addresses on the account side meet a single index row.
    """
    accounts = current_accounts(wh, at).withColumn("_email", normalized_email("email"))
    index = (wh.identity_history.where(valid_at(ts(at)))
             .select("identity_id", normalized_email("email").alias("_email"))
             .where(F.col("_email").isNotNull())
             .groupBy("_email")
             .agg(F.count_distinct("identity_id").alias("_owners"),
                  F.min("identity_id").alias("_match"))
             .where(F.col("_owners") == 1))
    linked = accounts.join(index, "_email", "left")
    return linked.select(
        "account_id", "source", "username", "identity_id",
        F.coalesce("identity_id", "_match").alias("linked_identity_id"),
        F.when(F.col("identity_id").isNotNull(), F.lit("explicit"))
        .when(F.col("_match").isNotNull(), F.lit("email")).alias("link_method"))


def duplicate_identity_emails(wh: Warehouse, at: datetime) -> DataFrame:
    """Normalized emails shared by two or more current identities, which block email linking."""
    cur = (current_identities(wh, at)
           .select("identity_id", normalized_email("email").alias("email_normalized"))
           .where(F.col("email_normalized").isNotNull()).distinct())
    return (cur.groupBy("email_normalized")
            .agg(F.count(F.lit(1)).alias("identity_count"),
                 F.array_join(F.sort_array(F.collect_list("identity_id")), ",").alias("identity_ids"))
            .where(F.col("identity_count") >= 2))


def management_chain(wh: Warehouse, at: datetime) -> DataFrame:
    """Every manager above each current identity, level 1 being the direct manager. A chain stops
    at an identity without a current manager, or before an identity would repeat."""
    cur = current_identities(wh, at).select("identity_id", "manager_id")
    edges = (cur.join(cur.select(F.col("identity_id").alias("manager_id")), "manager_id", "left_semi")
             .select(F.col("identity_id").alias("node"), F.col("manager_id").alias("parent")))
    return walk_up(edges).select(F.col("node").alias("identity_id"),
                                 F.col("ancestor").alias("manager_id"), "level")


def leaver_residual_access(wh: Warehouse, today: date) -> DataFrame:
    """Terminated people whose current accounts are still not disabled or still hold grants.

    ``terminated_at`` starts the latest unbroken run of terminated versions: the earliest
    terminated ``valid_from`` after the last non-terminated version up to the current one.
    """
    at = end_of_day(today)
    cur = current_identities(wh, at).where(F.col("employment_status") == "terminated").select(
        "identity_id", "display_name", F.col("valid_from").alias("_current_from"))
    versions = (wh.identity_history.select("identity_id", "valid_from", "employment_status")
                .join(cur.select("identity_id", "_current_from"), "identity_id")
                .where(F.col("valid_from") <= F.col("_current_from")))
    last_other = versions.groupBy("identity_id").agg(
        F.max(F.when(F.col("employment_status") != "terminated", F.col("valid_from")))
        .alias("_last_other"))
    terminated_at = (versions.where(F.col("employment_status") == "terminated")
                     .join(last_other, "identity_id")
                     .where(F.col("_last_other").isNull() | (F.col("valid_from") > F.col("_last_other")))
                     .groupBy("identity_id").agg(F.min("valid_from").alias("terminated_at")))
    leavers = cur.join(terminated_at, "identity_id")
    open_grants = (wh.grant_history.where(valid_at(ts(at)))
                   .select("account_id", "entitlement_source", "entitlement_id").distinct()
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("open_grants")))
    accounts = (current_accounts(wh, at).select("account_id", "identity_id",
                                                 F.col("status").alias("account_status"))
                .join(open_grants, "account_id", "left")
                .withColumn("open_grants", F.coalesce("open_grants", F.lit(0)).cast("bigint")))
    return (leavers.join(accounts, "identity_id")
            .where((~F.col("account_status").eqNullSafe(F.lit("disabled"))) | (F.col("open_grants") > 0))
            .select("identity_id", "display_name", "account_id", "account_status", "open_grants",
                    "terminated_at",
                    F.datediff(F.lit(as_date(today).isoformat()).cast("date"),
                               F.to_date("terminated_at")).alias("days_since_termination")))
