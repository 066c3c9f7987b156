"""Reconciliation of held access with what the policy approves."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.directory import current_accounts
from grantlens.operators.policy import unapproved_entitlements_daily
from grantlens.operators.review import approved_not_granted
from grantlens.sources.publication import publish_tables, published_table
from grantlens.sources.warehouse import Warehouse

PLAN_COLUMNS = ["action", "identity_id", "source", "entitlement_id", "account_id"]


def reconciliation_actions(wh: Warehouse, at: datetime, policy_source: str) -> DataFrame:
    """What brings held access in line with approved access at the end of a day (``at``).

    ``revoke`` takes an unapproved entitlement from the account that holds it. ``grant`` gives an approved
    one that nobody of the identity's accounts holds to its active account in that source with the lowest
    id; ``account_id`` is null where an account must first be created.
    """
    revoke = unapproved_entitlements_daily(wh, at, at, policy_source).select(
        F.lit("revoke").alias("action"), "identity_id", "source", "entitlement_id", "account_id")
    target = (current_accounts(wh, at).where("status = 'active' and identity_id is not null")
              .groupBy("identity_id", "source").agg(F.min("account_id").alias("account_id")))
    grant = (approved_not_granted(wh, at).where(F.col("source") != policy_source)
             .join(target, ["identity_id", "source"], "left")
             .select(F.lit("grant").alias("action"), "identity_id", "source", "entitlement_id", "account_id"))
    return revoke.unionByName(grant)


def plan_workspace(root: str, at: datetime) -> str:
    return f"{root}/plan-{at:%Y%m%dT%H%M%S}"


def plan_reconciliation(wh: Warehouse, root: str, at: datetime, policy_source: str) -> DataFrame:
    """Stores the plan for an instant and returns it; planning the instant again replaces its plan."""
    workspace = plan_workspace(root, at)
    publish_tables(wh.spark, workspace, {"actions": reconciliation_actions(wh, at, policy_source)})
    return published_table(wh.spark, workspace, "actions").select(*PLAN_COLUMNS)
