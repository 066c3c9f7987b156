"""Access reviews: peer comparison, movers, review worksheets, samples and risky accounts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.temporal import end_of_day, ts, valid_at
from grantlens.operators.access import access_at, identity_access_snapshot, identity_entitlements
from grantlens.operators.catalog import entitlement_sensitivity
from grantlens.operators.directory import active_identities, current_identities, stale_accounts
from grantlens.sources.warehouse import Warehouse

WORKSHEET_COLUMNS = [
    "reviewer_id", "reviewer_name", "identity_id", "display_name", "via_source", "via_account",
    "entitlement_source", "entitlement_id", "entitlement_name", "app_name", "sensitivity",
    "access_granted_date"]


def department_entitlement_matrix(wh: Warehouse, at: datetime) -> DataFrame:
    """Per department (as stored, NULL a group) and entitlement: distinct active holders, the
    department's active size and the share. Department sizes are a separate small aggregate
    joined null-safely."""
    active = active_identities(wh, at).select("identity_id", "department")
    sizes = active.groupBy("department").agg(F.count(F.lit(1)).alias("department_size"))
    held = (active.join(identity_entitlements(wh, at).select(
        "identity_id", "entitlement_source", "entitlement_id"), "identity_id")
        .groupBy("department", "entitlement_source", "entitlement_id")
        .agg(F.count_distinct("identity_id").alias("holders")))
    joined = held.join(sizes, held["department"].eqNullSafe(sizes["department"]))
    return joined.select(held["department"], "entitlement_source", "entitlement_id", "holders",
                         "department_size",
                         (F.col("holders") / F.col("department_size")).cast("double").alias("share"))


def peer_outlier_access(wh: Warehouse, at: datetime, min_group: int = 5,
                        max_share: float = 0.1) -> DataFrame:
    """Access few peers hold: peers share department and job title (both set); groups smaller
    than ``min_group`` are skipped; rows whose holder share is under ``max_share`` are flagged."""
    active = (active_identities(wh, at)
              .where(F.col("department").isNotNull() & F.col("job_title").isNotNull())
              .select("identity_id", "department", "job_title"))
    groups = (active.groupBy("department", "job_title")
              .agg(F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= min_group))
    members = active.join(groups, ["department", "job_title"])
    held = members.join(identity_entitlements(wh, at).select(
        "identity_id", "entitlement_source", "entitlement_id"), "identity_id")
    share = (held.groupBy("department", "job_title", "entitlement_source", "entitlement_id")
             .agg(F.count_distinct("identity_id").alias("_holders"))
             .join(groups.withColumnRenamed("group_size", "_size"), ["department", "job_title"])
             .withColumn("peer_share", (F.col("_holders") / F.col("_size")).cast("double"))
             .where(F.col("peer_share") < max_share))
    return (held.select("identity_id", "department", "job_title", "entitlement_source",
                        "entitlement_id", "group_size").distinct()
            .join(share, ["department", "job_title", "entitlement_source", "entitlement_id"])
            .select("identity_id", "department", "job_title", "entitlement_source",
                    "entitlement_id", "group_size", "peer_share"))


def mover_residual_access(wh: Warehouse, at: datetime, max_share: float = 0.1) -> DataFrame:
    """Active people whose department differs from their previous version's, holding access
    granted before the move that under ``max_share`` of the new department holds."""
    active = active_identities(wh, at).select("identity_id", "department")
    cur = current_identities(wh, at).select("identity_id", F.col("valid_from").alias("moved_at"))
    earlier = (wh.identity_history.select("identity_id", "valid_from", "department")
               .join(cur, "identity_id").where(F.col("valid_from") < F.col("moved_at"))
               .groupBy("identity_id")
               .agg(F.max_by("department", "valid_from").alias("_previous_department"),
                    F.count(F.lit(1)).alias("_n")))
    movers = (active.join(cur, "identity_id").join(earlier, "identity_id")
              .where(~F.col("department").eqNullSafe(F.col("_previous_department")))
              .select("identity_id", "department", "moved_at"))
    granted = (identity_access_snapshot(wh, at)
               .groupBy("identity_id", "entitlement_source", "entitlement_id")
               .agg(F.min("access_granted_date").alias("_granted")))
    matrix = department_entitlement_matrix(wh, at).select(
        "department", "entitlement_source", "entitlement_id", "share")
    rows = (movers.join(granted, "identity_id")
            .where(F.col("_granted") < F.col("moved_at")))
    cond = (rows["department"].eqNullSafe(matrix["department"])
            & (rows["entitlement_source"] == matrix["entitlement_source"])
            & (rows["entitlement_id"] == matrix["entitlement_id"]))
    return (rows.join(matrix, cond, "left")
            .select(rows["identity_id"], rows["department"], "moved_at",
                    rows["entitlement_source"], rows["entitlement_id"],
                    F.coalesce(matrix["share"], F.lit(0.0)).alias("peer_share"))
            .where(F.col("peer_share") < max_share))


def manager_review_worksheet(wh: Warehouse, at: datetime) -> DataFrame:
    """Each manager's direct reports with their current access, application and sensitivity."""
    reports = (active_identities(wh, at).where(F.col("manager_id").isNotNull())
               .select("identity_id", F.col("manager_id").alias("reviewer_id"),
                       F.col("manager_name").alias("reviewer_name")))
    sens = entitlement_sensitivity(wh).withColumnRenamed("source", "entitlement_source")
    return (identity_access_snapshot(wh, at).join(reports, "identity_id")
            .join(sens, ["entitlement_source", "entitlement_id"], "left")
            .select(*WORKSHEET_COLUMNS))


def sampled_access_review(worksheet: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Up to ``k`` rows per reviewer drawn uniformly without replacement.

    Rows are ordered by a seeded hash of their key, a pseudo-random permutation that is the same
    for the same seed and input. ``row_number() <= k`` lets Spark keep only the top ``k`` per
    reviewer inside each map task before the shuffle, so a reviewer with a third of all rows
    still ships at most ``k`` rows per task.
    """
    key = ["identity_id", "via_source", "via_account", "entitlement_source", "entitlement_id"]
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    w = Window.partitionBy("reviewer_id").orderBy(draw, *key)
    return (worksheet.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= k)
            .select("reviewer_id", *key[:3], "entitlement_source", "entitlement_id",
                    "entitlement_name", "app_name", "sensitivity"))


def dormant_privileged_accounts(wh: Warehouse, today: date, days: int = 7,
                                min_sensitivity: int = 3) -> DataFrame:
    """Stale accounts holding grants in force now on entitlements of at least ``min_sensitivity``."""
    at = end_of_day(today)
    stale = stale_accounts(wh, today, days).select("account_id", "username", "source", "last_login_at")
    sens = (entitlement_sensitivity(wh).where(F.col("sensitivity") >= min_sensitivity)
            .withColumnRenamed("source", "entitlement_source"))
    held = (wh.grant_history.where(valid_at(ts(at)))
            .select("account_id", "entitlement_source", "entitlement_id").distinct()
            .join(sens, ["entitlement_source", "entitlement_id"]))
    return (stale.join(held, "account_id")
            .groupBy("account_id", "username", "source", "last_login_at")
            .agg(F.count(F.lit(1)).alias("privileged_count"),
                 F.max("sensitivity").cast("int").alias("max_sensitivity")))


def entitlement_holder_counts(wh: Warehouse, at: datetime, catalog: DataFrame) -> DataFrame:
    """Distinct identities and accounts holding each catalog entitlement now (zero when none).
    Accounts count when the account has a current row, owner or not."""
    from grantlens.operators.access import account_grants_at

    ids = (identity_entitlements(wh, at)
           .groupBy(F.col("entitlement_source").alias("source"), "entitlement_id")
           .agg(F.count_distinct("identity_id").alias("identity_count")))
    accts = (account_grants_at(wh, [at])
             .groupBy(F.col("entitlement_source").alias("source"), "entitlement_id")
             .agg(F.count_distinct("account_id").alias("account_count")))
    return (catalog.select("source", "entitlement_id")
            .join(ids, ["source", "entitlement_id"], "left")
            .join(accts, ["source", "entitlement_id"], "left")
            .select("source", "entitlement_id",
                    F.coalesce("identity_count", F.lit(0)).cast("bigint").alias("identity_count"),
                    F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count")))


def approx_entitlement_holders(wh: Warehouse, at: datetime, log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct holders per entitlement held now, straight from the access rows.

    A sketch of few holders is small, so a large catalog of rarely held entitlements needs little
    memory. The relative standard error is about ``1.04 / sqrt(2 ** log2_registers)``."""
    return (access_at(wh, [at])
            .groupBy("entitlement_source", "entitlement_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("identity_id", log2_registers))
                 .cast("bigint").alias("approx_holders")))


def approved_not_granted(wh: Warehouse, at: datetime) -> DataFrame:
    """Approved (identity, source, entitlement) in force now, for identities in force now, that
    no account of the identity holds; with the earliest start of the approvals in force."""
    live = wh.identity_history.where(valid_at(ts(at))).select("identity_id")
    approved = (wh.wanted_access.where(valid_at(ts(at)))
                .join(live, "identity_id", "left_semi")
                .groupBy("identity_id", "source", "entitlement_id")
                .agg(F.min("valid_from").alias("approved_since")))
    held = access_at(wh, [at]).select(
        "identity_id", F.col("entitlement_source").alias("source"), "entitlement_id")
    return approved.join(held, ["identity_id", "source", "entitlement_id"], "left_anti")
