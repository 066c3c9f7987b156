"""Access that breaks a rule or a reviewer's decision."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.attributes import json_string_member
from grantlens.functions.temporal import ts, valid_at
from grantlens.functions.text import normalized_email as normalized
from grantlens.operators.access import access_at, identity_access_rows
from grantlens.operators.catalog import entitlement_list
from grantlens.operators.directory import current_identities
from grantlens.operators.review import manager_review_worksheet
from grantlens.sources.warehouse import Warehouse

SIDES = ["source_a", "entitlement_id_a", "source_b", "entitlement_id_b"]


def segregation_of_duties_conflicts(wh: Warehouse, at: datetime) -> DataFrame:
    """Identities that hold both sides of a rule in force at ``at``, with the accounts carrying each side.

    Access meets each side on its own and is then grouped by rule and identity, so holders are never
    paired, however common an entitlement is. Rules whose sides are the same entitlement do not count.
    """
    rules = (wh.table("sod_rules").where(valid_at(ts(at)))
             .where((F.col("source_a") != F.col("source_b")) | (F.col("entitlement_id_a") != F.col("entitlement_id_b")))
             .select("rule_id", *SIDES))
    sides = rules.select("rule_id", F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"source_{side}").alias("entitlement_source"),
                 F.col(f"entitlement_id_{side}").alias("entitlement_id")) for side in "ab"])).alias("s")).select(
        "rule_id", "s.*")
    carried = {side: F.collect_set(F.when(F.col("side") == side, F.col("account_id"))) for side in "ab"}
    held = (access_at(wh, [at]).join(sides, ["entitlement_source", "entitlement_id"])
            .groupBy("rule_id", "identity_id")
            .agg(F.max("display_name").alias("display_name"),
                 *[accounts.alias(f"accounts_{side}") for side, accounts in carried.items()])
            .where("size(accounts_a) > 0 and size(accounts_b) > 0"))
    return held.join(rules, "rule_id").select(
        "rule_id", "identity_id", "display_name", *SIDES,
        *[F.array_join(F.sort_array(f"accounts_{side}"), ", ").alias(f"accounts_{side}") for side in "ab"])


def standing_decisions(decisions: DataFrame, keys: list[str]) -> DataFrame:
    """The latest decision per key as ``last``, a struct of ``decided_at`` and ``revoked``. Only those that
    certify or revoke count; at equal times a revocation wins."""
    decision = F.lower(F.regexp_replace("decision", r"^\s+|\s+$", ""))
    return (decisions.where(decision.isin("certified", "revoked")).withColumnRenamed("source", "entitlement_source")
            .groupBy(*keys).agg(F.max(F.struct("decided_at", (decision == "revoked").alias("revoked"))).alias("last")))


def access_review_completion(wh: Warehouse, opened: datetime, deadline: datetime) -> DataFrame:
    """Per reviewer, how many rows of the review worksheet as of ``opened`` were certified, revoked or left
    open by the ``deadline``. Only the row's own reviewer settles it."""
    key = ["reviewer_id", "identity_id", "entitlement_source", "entitlement_id"]
    in_time = wh.table("review_decisions").where(F.col("decided_at").between(ts(opened), ts(deadline)))
    rows = manager_review_worksheet(wh, opened).select(*key).join(standing_decisions(in_time, key), key, "left")
    return rows.groupBy("reviewer_id").agg(
        F.count_if(~F.col("last.revoked")).alias("certified_count"),
        F.count_if(F.col("last.revoked")).alias("revoked_count"),
        F.count_if(F.col("last").isNull()).alias("open_count"))


def revocations_not_carried_out(wh: Warehouse, at: datetime) -> DataFrame:
    """Access held at ``at`` whose latest review decision until then was to revoke it, per account.

    Decisions count in any case and with white space around them; of decisions at the same time a
    revocation wins. ``granted_again`` tells access granted anew after the decision."""
    latest = (standing_decisions(wh.table("review_decisions").where(F.col("decided_at") <= ts(at)),
                                 ["identity_id", "entitlement_source", "entitlement_id"])
              .where("last.revoked"))
    return (identity_access_rows(wh, at).join(latest, ["identity_id", "entitlement_source", "entitlement_id"])
            .select("identity_id", "via_source", "via_account", "entitlement_source", "entitlement_id",
                    F.col("last.decided_at").alias("revoked_at"), "access_granted_date",
                    (F.col("access_granted_date") > F.col("last.decided_at")).alias("granted_again")))


def entitlement_owner_orphans(wh: Warehouse, at: datetime) -> DataFrame:
    """Catalog entitlements whose owner attribute names no identity (by id or email) and no team in force
    at ``at``. Case and outer white space do not matter; entitlements without an owner give no row."""
    people = current_identities(wh, at)
    known = (people.select(normalized("identity_id").alias("known"))
             .union(people.select(normalized("email")))
             .union(wh.table("teams").where(valid_at(ts(at))).select(normalized("team_name")))
             .where("known is not null").distinct())
    owned = entitlement_list(wh).select(
        "source", "entitlement_id", "name", json_string_member(F.col("attributes"), "owner").alias("owner"))
    return (owned.withColumn("known", normalized("owner")).where("known is not null")
            .join(known, "known", "left_anti").select("source", "entitlement_id", "name", "owner"))
