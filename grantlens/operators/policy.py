"""Policy coverage: held access the policy's wanted state does not approve, per day, and its
trends.

Held access keeps one row with the list of days at whose end it was held. Approved days are taken off
that list, joined on (identity, source, entitlement), and rows are expanded to days only at the
end, so a range of days moves little more data than one day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.temporal import (
    as_date,
    days_in_range,
    dt,
    end_of_day,
    instants_in_force,
    valid_during,
)
from grantlens.operators.access import access_spans
from grantlens.operators.catalog import map_applications
from grantlens.sources.warehouse import Warehouse

DAILY_KEY = ["snapshot_date", "identity_id", "account_id", "source", "entitlement_id"]
GRANTED_SERIES = "Granted entitlements"
UNAPPROVED_SERIES = "Unapproved entitlements"


def _dates(instants: Column) -> Column:
    return F.transform(instants, lambda t: F.to_date(t))


def held_days(wh: Warehouse, start: date, end: date, policy_source: str) -> DataFrame:
    """One row per identity, account and entitlement held at the end of any day of the range, leaving
    out entitlements of the policy system itself; ``held`` lists those days.

    Lists hold dates, half the size of instants, since they are sorted and shuffled with every row."""
    instants = [end_of_day(d) for d in days_in_range(start, end)]
    return (access_spans(wh, instants, exclude_source=policy_source)
            .groupBy("identity_id", "account_id", F.col("entitlement_source").alias("source"), "entitlement_id")
            .agg(F.array_distinct(F.flatten(F.collect_list(_dates(F.col("instants"))))).alias("held")))


def with_unapproved_days(held: DataFrame, wh: Warehouse, start: date, end: date) -> DataFrame:
    """Adds ``unapproved``: the held days at whose end no wanted row for the same identity, source and
    entitlement is in force. The account is not part of approval."""
    instants = [end_of_day(d) for d in days_in_range(start, end)]
    key = ["identity_id", "source", "entitlement_id"]
    approved = (wh.wanted_access.where(valid_during(instants[0], instants[-1]))
                .groupBy(*key).agg(F.flatten(F.collect_list(_dates(instants_in_force(instants)))).alias("_approved")))
    return (held.join(approved.hint("merge"), key, "left")
            .withColumn("unapproved", F.when(F.col("_approved").isNull(), F.col("held"))
                        .otherwise(F.array_except("held", "_approved")))
            .drop("_approved"))


def _per_day(rows: DataFrame, days: str) -> DataFrame:
    return rows.withColumn("snapshot_date", F.explode(days)).select(*DAILY_KEY)


def actual_entitlements_daily(wh: Warehouse, start: date, end: date,
                              policy_source: str) -> DataFrame:
    """One row per day, identity, account and entitlement held at the day's end, leaving out
    entitlements of the policy system itself."""
    return _per_day(held_days(wh, start, end, policy_source), "held")


def unapproved_entitlements_daily(wh: Warehouse, start: date, end: date,
                                  policy_source: str) -> DataFrame:
    """Daily held access with no wanted row for the same identity, source and entitlement in
    force at that day's end. The account is not part of approval."""
    held = held_days(wh, start, end, policy_source)
    return _per_day(with_unapproved_days(held, wh, start, end), "unapproved")


def unapproved_entitlements_timeseries(unapproved: DataFrame) -> DataFrame:
    """Unapproved rows per day and source; no zero fill."""
    return (unapproved.groupBy("snapshot_date", "source")
            .agg(F.count(F.lit(1)).alias("unapproved_entitlement_count")))


def affected_identities_latest(unapproved: DataFrame) -> DataFrame:
    """Distinct identities with unapproved access on the newest day that has any (0 if none).

    Per-day distinct counts are taken with a partial aggregation over all days, and the newest
    day's figure is picked from that small result, so the daily table is read once."""
    per_day = (unapproved.groupBy("snapshot_date")
               .agg(F.count_distinct("identity_id").alias("_n")))
    return per_day.agg(F.coalesce(F.max_by("_n", "snapshot_date"), F.lit(0)).cast("bigint")
                       .alias("affected_identities"))


def unapproved_entitlements_latest(unapproved: DataFrame) -> DataFrame:
    per_day = unapproved.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.agg(F.coalesce(F.max_by("_n", "snapshot_date"), F.lit(0)).cast("bigint")
                       .alias("unapproved_entitlements"))


def unapproved_by_source_latest(unapproved: DataFrame) -> DataFrame:
    """Per source on the newest day: rows, distinct identities and distinct accounts."""
    per_day = (unapproved.groupBy("snapshot_date", "source")
               .agg(F.count(F.lit(1)).alias("unapproved_entitlement_count"),
                    F.count_distinct("identity_id").alias("affected_identity_count"),
                    F.count_distinct("account_id").alias("affected_account_count")))
    newest = per_day.agg(F.max("snapshot_date").alias("snapshot_date"))
    return (per_day.join(newest, "snapshot_date", "left_semi")
            .select("source", "unapproved_entitlement_count", "affected_identity_count",
                    "affected_account_count")
            .orderBy(F.col("unapproved_entitlement_count").desc(), F.col("source").asc_nulls_last()))


def unapproved_identities_latest(unapproved: DataFrame, active: DataFrame) -> DataFrame:
    """The triage list: on the newest day with unapproved rows, people grouped by display name,
    email and department (falling back to the identity id, the id, and ``Unknown`` when the
    identity is not active), with counts and the sorted, comma-joined sources involved.

    All days are grouped at once and the newest is picked from the small result."""
    rows = unapproved.join(
        active.select("identity_id", "display_name", "email", "department"), "identity_id", "left")
    grouped = (rows.groupBy("snapshot_date",
                            F.coalesce("display_name", "identity_id").alias("display_name"),
                            F.coalesce("email", "identity_id").alias("email"),
                            F.coalesce("department", F.lit("Unknown")).alias("department"))
               .agg(F.count(F.lit(1)).alias("unapproved_entitlement_count"),
                    F.count_distinct("account_id").alias("affected_account_count"),
                    F.when(F.count("source") > 0,
                           F.array_join(F.sort_array(F.collect_set("source")), ", "))
                    .alias("affected_sources")))
    newest = grouped.agg(F.max("snapshot_date").alias("snapshot_date"))
    return (grouped.join(newest, "snapshot_date", "left_semi").drop("snapshot_date")
            .orderBy(F.col("unapproved_entitlement_count").desc(), F.col("display_name").asc_nulls_last()))


def granted_vs_unapproved_trend(actual: DataFrame, timeseries: DataFrame) -> DataFrame:
    granted = (actual.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("entitlement_count"))
               .select("snapshot_date", F.lit(GRANTED_SERIES).alias("series"), "entitlement_count"))
    unapproved = (timeseries.groupBy("snapshot_date")
                  .agg(F.sum("unapproved_entitlement_count").cast("bigint").alias("entitlement_count"))
                  .select("snapshot_date", F.lit(UNAPPROVED_SERIES).alias("series"),
                          "entitlement_count"))
    return granted.unionByName(unapproved).orderBy("snapshot_date", "series")


def rounded_share(part: Column, whole: Column, places: int = 4) -> Column:
    """``part / whole`` rounded half away from zero to ``places`` decimals, computed exactly in
    integer arithmetic (no intermediate decimal rounding), as a double; NULL when ``whole`` is 0."""
    scale = 10 ** places
    num = part.cast("bigint") * F.lit(2 * scale) + whole.cast("bigint")
    den = whole.cast("bigint") * F.lit(2)
    # num - pmod(num, den) is an exact multiple of den, so the quotient is an exact integer
    q = F.when(whole != 0, ((num - F.pmod(num, den)) / den).cast("bigint"))
    return (q / F.lit(scale)).cast("double")


def unapproved_rate_trend(actual: DataFrame, unapproved: DataFrame) -> DataFrame:
    """Daily share of held access that is unapproved, for days with held access."""
    granted = actual.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_g"))
    unapp = unapproved.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_u"))
    return (granted.join(unapp, "snapshot_date", "left")
            .where(F.col("_g") > 0)
            .select("snapshot_date",
                    rounded_share(F.coalesce("_u", F.lit(0)), F.col("_g")).alias("unapproved_access_rate"))
            .orderBy("snapshot_date"))


def coverage_by_day(actual: DataFrame, unapproved: DataFrame) -> DataFrame:
    """For every day with held access: rows held and unapproved, the unapproved share, and how many
    identities and accounts are affected."""
    held = actual.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("granted_count"))
    found = (unapproved.groupBy("snapshot_date")
             .agg(F.count(F.lit(1)).alias("unapproved_count"),
                  F.count_distinct("identity_id").alias("affected_identity_count"),
                  F.count_distinct("account_id").alias("affected_account_count")))
    return (held.join(found, "snapshot_date", "left").na.fill(0)
            .select("snapshot_date", "granted_count", "unapproved_count",
                    rounded_share(F.col("unapproved_count"), F.col("granted_count")).alias("unapproved_access_rate"),
                    "affected_identity_count", "affected_account_count"))


def newest_unapproved_day(wh: Warehouse, start: date, end: date, policy_source: str) -> date:
    """The newest day of the range that has unapproved access, else ``end``. Days are tried from the end,
    so usually one day of access is worked out however long the range is."""
    for day in reversed(days_in_range(start, end)):
        if not unapproved_entitlements_daily(wh, day, day, policy_source).isEmpty():
            return day
    return end


def unapproved_by_source_trend(timeseries: DataFrame) -> DataFrame:
    return timeseries.select("snapshot_date", "source", "unapproved_entitlement_count").orderBy(
        "snapshot_date", "source")


def unapproved_access_age(unapproved: DataFrame, end: date) -> DataFrame:
    """For each unapproved row of the last day, the run of consecutive unapproved days ending
    then. Within a key, the ``n``-th newest day belongs to the run when it equals ``end - (n-1)``;
    the window is partitioned by the full key, so no partition is large."""
    key = ["identity_id", "account_id", "source", "entitlement_id"]
    w = Window.partitionBy(*key).orderBy(F.col("snapshot_date").desc())
    ranked = unapproved.select(*key, "snapshot_date").distinct().withColumn(
        "_n", F.row_number().over(w))
    in_run = ranked.where(F.date_add(F.col("snapshot_date"), F.col("_n") - 1) == dt(end))
    return (in_run.groupBy(*key)
            .agg(F.min("snapshot_date").alias("first_unapproved_date"),
                 F.count(F.lit(1)).cast("int").alias("streak_days")))


def policy_coverage_by_application(wh: Warehouse, day: date, policy_source: str) -> DataFrame:
    """Per application (NULL a group) and source on one day: held rows, unapproved rows and the
    unapproved share rounded to four decimals."""
    d = as_date(day)
    actual = actual_entitlements_daily(wh, d, d, policy_source)
    unapproved = unapproved_entitlements_daily(wh, d, d, policy_source)
    apps = map_applications(wh).select("source", "entitlement_id", "app_name")
    granted = (actual.join(apps, ["source", "entitlement_id"], "left")
               .groupBy("app_name", "source").agg(F.count(F.lit(1)).alias("granted_count")))
    unapp = (unapproved.join(apps, ["source", "entitlement_id"], "left")
             .groupBy("app_name", "source").agg(F.count(F.lit(1)).alias("unapproved_count")))
    cond = (granted["source"] == unapp["source"]) & granted["app_name"].eqNullSafe(unapp["app_name"])
    return (granted.join(unapp, cond, "left")
            .select(granted["app_name"], granted["source"], "granted_count",
                    F.coalesce("unapproved_count", F.lit(0)).cast("bigint").alias("unapproved_count"))
            .withColumn("unapproved_rate", rounded_share(F.col("unapproved_count"),
                                                         F.col("granted_count"))))


def approx_unapproved_identities_trend(unapproved: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identities per day and source (relative standard
    deviation ``rsd``); mergeable sketches, so it aggregates map-side."""
    return (unapproved.groupBy("snapshot_date", "source")
            .agg(F.approx_count_distinct("identity_id", rsd).cast("bigint").alias("approx_identities")))
