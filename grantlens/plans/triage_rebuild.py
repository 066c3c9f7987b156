"""From raw account exports to the list of people with unapproved access, in stages that are stored.

Every stage is a publication of its own under the run's folder. A run that stopped is started again with
the same folder: finished stages are read back, the unfinished one is computed anew, and nothing is
stored twice. The order in which export runs arrived does not matter.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.temporal import ts, valid_at
from grantlens.operators.directory import current_identities, link_accounts
from grantlens.operators.history import build_account_history
from grantlens.operators.policy import DAILY_KEY, unapproved_entitlements_daily
from grantlens.sources.publication import newest_publication, publish_tables, published_table
from grantlens.sources.extracts import EXTRACT_COLUMNS, check_extracts
from grantlens.sources.schemas import ACCOUNT_HISTORY
from grantlens.sources.warehouse import FrameWarehouse, Warehouse

STAGES = ("checked_exports", "account_history", "linked_accounts", "unapproved_access", "triage")


def stored_stage(wh: Warehouse, root: str, stage: str, compute: Callable[[], DataFrame],
                 partition_by: str | None = None) -> DataFrame:
    """The stored rows of a stage, computed only if an earlier start of this run has not finished it."""
    if newest_publication(wh.spark, f"{root}/{stage}") is None:
        publish_tables(wh.spark, f"{root}/{stage}", {stage: compute()}, partition_by=partition_by)
    return published_table(wh.spark, f"{root}/{stage}", stage)


def _as_accounts(history: DataFrame) -> DataFrame:
    """Rebuilt account versions in the shape of the warehouse's account history."""
    given = {"account_id": "native_id", "identity_id": "owner_hint"}
    return history.select(*[
        F.col(given.get(f.name, f.name)).alias(f.name) if given.get(f.name, f.name) in history.columns
        else F.lit(None).cast(f.dataType).alias(f.name) for f in ACCOUNT_HISTORY.fields])


def _with_accounts(wh: Warehouse, accounts: DataFrame) -> Warehouse:
    return FrameWarehouse(wh.spark, identity_history=wh.identity_history, account_history=accounts,
                          grant_history=wh.grant_history, wanted_access=wh.wanted_access)


def _linked(wh: Warehouse, history: DataFrame, at: datetime) -> DataFrame:
    """The accounts in force at ``at`` with their owner: the hint of the export, else the one person with
    the account's email."""
    accounts = _as_accounts(history).where(valid_at(ts(at)))
    owners = link_accounts(_with_accounts(wh, accounts), at).select(
        "account_id", F.col("linked_identity_id").alias("identity_id"))
    return accounts.drop("identity_id").join(owners, "account_id").select(*[f.name for f in ACCOUNT_HISTORY.fields])


def _people(wh: Warehouse, unapproved: DataFrame, at: datetime) -> DataFrame:
    names = current_identities(wh, at).select("identity_id", "display_name")
    return (unapproved.groupBy("identity_id")
            .agg(F.count(F.lit(1)).alias("unapproved_entitlement_count"),
                 F.count_distinct("account_id").alias("affected_account_count"),
                 F.array_join(F.sort_array(F.collect_set("source")), ", ").alias("affected_sources"))
            .join(names, "identity_id")
            .select("identity_id", "display_name", "unapproved_entitlement_count", "affected_account_count",
                    "affected_sources"))


def rebuild_triage(wh: Warehouse, exports: DataFrame, root: str, at: datetime, policy_source: str) -> DataFrame:
    """People with access at the end of a day (``at``) that the policy does not approve, worked out from raw
    account exports instead of the stored account history.

    Rejected export rows are kept in the first stage with the check that they failed. Grants, people and
    approvals come from ``wh``.
    """
    checked = stored_stage(wh, root, "checked_exports", lambda: check_extracts(exports, wh.extract_runs)
                           .withColumn("outcome", F.coalesce("failed_check", F.lit("accepted")))
                           .drop("failed_check"), partition_by="outcome")
    accepted = checked.where("outcome = 'accepted'").select(*EXTRACT_COLUMNS)
    history = stored_stage(wh, root, "account_history", lambda: build_account_history(accepted, wh.extract_runs))
    linked = stored_stage(wh, root, "linked_accounts", lambda: _linked(wh, history, at))
    unapproved = stored_stage(wh, root, "unapproved_access", lambda: unapproved_entitlements_daily(
        _with_accounts(wh, linked), at, at, policy_source).select(*DAILY_KEY))
    return stored_stage(wh, root, "triage", lambda: _people(wh, unapproved, at))
