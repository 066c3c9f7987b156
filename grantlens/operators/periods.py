"""Unbroken periods of access: from when until when each identity held each entitlement.

Three histories decide: the grant, the account's version in force and its owner, and the owner's own
presence. Each is turned into periods, the periods are intersected, and what overlaps or touches is
merged, so no instant or day is ever expanded. All windows and joins are keyed by an account, an
identity, or an identity with one entitlement.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.temporal import dt, end_of_day, ts, valid_at, valid_during
from grantlens.sources.warehouse import Warehouse

TRIPLE = ["identity_id", "source", "entitlement_id"]
PERIOD_COLUMNS = [*TRIPLE, "held_from", "held_to"]


def not_empty(valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """False for intervals that end when, or before, they start."""
    return F.col(valid_to).isNull() | (F.col(valid_to) > F.col(valid_from))


def _reach(end: str) -> Column:
    """An end that sorts after all others when it is open."""
    return F.struct(F.col(end).isNull().alias("open"), F.col(end).alias("end"))


def merged_periods(periods: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The maximal unbroken periods per key; a null ``end`` is open. Overlapping and touching
    periods become one, found by comparing each start with the latest end before it."""
    order = Window.partitionBy(*keys).orderBy(start)
    before = F.max(_reach(end)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    breaks = before.isNull() | (~before["open"] & (F.col(start) > before["end"]))
    return (periods.select(*keys, start, end, breaks.cast("int").alias("_breaks"))
            .withColumn("_period", F.sum("_breaks").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_period")
            .agg(F.min(start).alias(start), F.max(_reach(end)).alias("_reach"))
            .select(*keys, start, F.when(~F.col("_reach.open"), F.col("_reach.end")).alias(end)))


def ownership_periods(accounts: DataFrame) -> DataFrame:
    """When each account belonged to whom: (account_id, identity_id, owned_from, owned_to).

    In force is the version that started last among those valid, so a version may give way to a later
    one and come back when that one ends. The owner can only change where a version starts or ends;
    ends are joined with the versions that overlap others, which are few in a tidy history.
    """
    w = Window.partitionBy("account_id").orderBy("valid_from")
    versions = (accounts.where(not_empty())
                .groupBy("account_id", "valid_from")
                .agg(F.max(F.struct("identity_id", "valid_to")).alias("_v"))
                .select("account_id", "valid_from", "_v.*")
                .withColumns({"_next": F.lead("valid_from").over(w), "_before": F.max(_reach("valid_to")).over(
                    w.rowsBetween(Window.unboundedPreceding, -1))}))
    in_force = F.struct("valid_from", "identity_id").alias("in_force")
    starts = versions.select("account_id", F.col("valid_from").alias("at"), in_force)
    ends = (versions.where("valid_to is not null").select("account_id", F.col("valid_to").alias("at"))
            .distinct())
    overlapping = versions.where((F.col("valid_to").isNull() & F.col("_next").isNotNull())
                                 | (F.col("valid_to") > F.col("_next"))
                                 | F.col("_before.open") | (F.col("_before.end") > F.col("valid_from")))
    resumed = (ends.join(overlapping, "account_id").where(valid_at(F.col("at")))
               .select("account_id", "at", in_force))
    nobody = ends.withColumn("in_force", F.lit(None).cast(starts.schema["in_force"].dataType))
    changes = (starts.union(resumed).union(nobody).groupBy("account_id", "at")
               .agg(F.max("in_force").alias("in_force")))
    owned = (changes.select("account_id", "in_force.identity_id", F.col("at").alias("owned_from"),
                            F.lead("at").over(Window.partitionBy("account_id").orderBy("at")).alias("owned_to"))
             .where("identity_id is not null"))
    return merged_periods(owned, ["account_id", "identity_id"], "owned_from", "owned_to")


def held_pieces(wh: Warehouse, between: tuple[datetime, datetime] | None = None) -> DataFrame:
    """Access in pieces that may repeat, overlap or touch: a grant while its account has an owner who
    is in force. With ``between``, only pieces needed to tell who holds what within those instants."""
    def rows(history: DataFrame) -> DataFrame:
        return history.where(not_empty()) if between is None else history.where(
            not_empty() & valid_during(*between))

    def overlap(a: tuple[str, str], b: tuple[str, str]) -> Column:
        return ((F.col(b[1]).isNull() | (F.col(a[0]) < F.col(b[1])))
                & (F.col(a[1]).isNull() | (F.col(b[0]) < F.col(a[1]))))

    present = merged_periods(rows(wh.identity_history).select("identity_id", "valid_from", "valid_to"),
                             ["identity_id"], "valid_from", "valid_to")
    owners = (ownership_periods(rows(wh.account_history)).join(present, "identity_id")
              .where(overlap(("owned_from", "owned_to"), ("valid_from", "valid_to")))
              .select("account_id", "identity_id", F.greatest("owned_from", "valid_from").alias("owned_from"),
                      F.least("owned_to", "valid_to").alias("owned_to")))
    grants = rows(wh.grant_history).select(
        "account_id", F.col("entitlement_source").alias("source"), "entitlement_id", "valid_from", "valid_to")
    return (grants.join(owners, "account_id")
            .where(overlap(("owned_from", "owned_to"), ("valid_from", "valid_to")))
            .select(*TRIPLE, F.greatest("owned_from", "valid_from").alias("held_from"),
                    F.least("owned_to", "valid_to").alias("held_to")))


def access_periods(wh: Warehouse) -> DataFrame:
    """The maximal periods in which each identity held each entitlement, through whichever account;
    ``held_to`` is null while access has no end. At any instant the rows covering it are the identity,
    source and entitlement of ``access.identity_access_snapshot``."""
    return merged_periods(held_pieces(wh), TRIPLE, "held_from", "held_to").select(*PERIOD_COLUMNS)


def store_access_periods(wh: Warehouse, path: str) -> DataFrame:
    """Computes the periods once and stores them under a new ``path``, ordered by identity, so that a
    lookup of one identity reads few row groups; returns the stored rows."""
    (access_periods(wh).repartitionByRange("identity_id").sortWithinPartitions("identity_id", "held_from")
     .write.mode("errorifexists").parquet(path))
    return wh.spark.read.parquet(path)


def held_at(periods: DataFrame, at: datetime) -> DataFrame:
    """Who held what at one instant, looked up in stored periods."""
    return periods.where(valid_at(ts(at), "held_from", "held_to")).select(*TRIPLE)


def daily_access_changes(wh: Warehouse, start_day: date, end_day: date) -> DataFrame:
    """Per day, the (identity, source, entitlement) held at that day's end but not the previous day's
    (added) and the reverse (removed); every day of the range appears, zeros included.

    Pieces of access are rounded to the days whose ends they cover before they are merged, so a gap
    within a day does not count, and additions and removals are the starts and ends that remain.
    """
    def first_seen(instant: str) -> Column:
        return F.to_date(F.col(instant) + F.expr("interval 999999 microseconds"))

    before = end_of_day(date.fromordinal(start_day.toordinal() - 1))
    days = (held_pieces(wh, (before, end_of_day(end_day)))
            .select(*TRIPLE, first_seen("held_from").alias("first"), first_seen("held_to").alias("gone"))
            .where(not_empty("first", "gone")))
    runs = merged_periods(days, TRIPLE, "first", "gone")
    changes = (runs.select(F.explode(F.array(
        F.struct(F.col("first").alias("snapshot_date"), F.lit(1).alias("added"), F.lit(0).alias("removed")),
        F.struct(F.col("gone").alias("snapshot_date"), F.lit(0).alias("added"), F.lit(1).alias("removed"))))
        .alias("c")).select("c.*").where(F.col("snapshot_date").between(dt(start_day), dt(end_day))))
    spine = wh.spark.range(1).select(
        F.explode(F.sequence(dt(start_day), dt(end_day))).alias("snapshot_date"),
        F.lit(0).alias("added"), F.lit(0).alias("removed"))
    return (spine.union(changes).groupBy("snapshot_date")
            .agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
            .orderBy("snapshot_date"))
