"""Runnable reports: each job reads the warehouse tables under ``tables_dir`` and returns the
report as a DataFrame (no rows are collected). Defaults describe the standard reporting calendar;
pass the run's own dates in production.

Calendar defaults:

* ``REPORT_DAY``: the day the "current" reports describe, read at its last second.
* ``DAILY_START``..``REPORT_DAY``: the two-week window of daily policy snapshots.
* ``AUDIT_INSTANT``: the instant of the point-in-time audit snapshots.
* ``CHANGES_START``..``CHANGES_END``: the window of the access-change reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from grantlens.functions.temporal import end_of_day, start_of_day
from grantlens.operators import access, catalog, compliance, directory, hierarchy, periods, policy, quality, review
from grantlens.sources.warehouse import Warehouse

REPORT_DAY = date(2024, 6, 30)
DAILY_START = date(2024, 6, 17)
AUDIT_INSTANT = datetime(2024, 3, 15, 23, 59, 59)
CHANGES_START = date(2024, 1, 1)
CHANGES_END = date(2024, 6, 29)
DAILY_CHANGES_START = date(2024, 6, 1)
MONTH_ENDS = (date(2023, 1, 31), date(2024, 6, 30))
POLICY_SOURCE = "policy"
STALE_DAYS = 7


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, tables_dir)


def _now(today: date) -> datetime:
    return end_of_day(today)


# Current-state views -------------------------------------------------------------------------

def active_identities(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.active_identities(_wh(spark, tables_dir), _now(today))


def current_accounts(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.current_accounts(_wh(spark, tables_dir), _now(today))


def orphaned_accounts(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.orphaned_accounts(_wh(spark, tables_dir), _now(today))


def entitlement_list(spark, tables_dir) -> DataFrame:
    return catalog.entitlement_list(_wh(spark, tables_dir))


def entitlement_relations(spark, tables_dir) -> DataFrame:
    return catalog.entitlement_relations(_wh(spark, tables_dir))


def identity_entitlements(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return access.identity_entitlements(_wh(spark, tables_dir), _now(today))


# Directory reports ---------------------------------------------------------------------------

def active_humans_count(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.active_humans_count(_wh(spark, tables_dir), _now(today))


def humans_by_department(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.humans_by_department(_wh(spark, tables_dir), _now(today))


def identity_roster(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.identity_roster(_wh(spark, tables_dir), _now(today))


def roster_search(spark, tables_dir, name: str | None = None,
                  departments: Sequence[str] | None = None, today: date = REPORT_DAY) -> DataFrame:
    return directory.roster_search(_wh(spark, tables_dir), _now(today), name, departments)


def stale_accounts(spark, tables_dir, today: date = REPORT_DAY, days: int = STALE_DAYS) -> DataFrame:
    return directory.stale_accounts(_wh(spark, tables_dir), today, days)


def stale_accounts_count(spark, tables_dir, today: date = REPORT_DAY,
                         days: int = STALE_DAYS) -> DataFrame:
    return directory.count_rows(directory.stale_accounts(_wh(spark, tables_dir), today, days))


def stale_accounts_search(spark, tables_dir, username: str | None = None,
                          sources: Sequence[str] | None = None,
                          statuses: Sequence[str] | None = None, today: date = REPORT_DAY,
                          days: int = STALE_DAYS) -> DataFrame:
    return directory.stale_accounts_search(_wh(spark, tables_dir), today, days, username, sources,
                                           statuses)


def orphan_accounts_count(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.count_rows(directory.orphaned_accounts(_wh(spark, tables_dir), _now(today)))


def department_values(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.distinct_sorted(
        directory.active_identities(_wh(spark, tables_dir), _now(today)), "department")


def identity_email_values(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.distinct_sorted(
        directory.active_identities(_wh(spark, tables_dir), _now(today)), "email")


def source_values(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return catalog.source_values(wh, directory.current_accounts(wh, _now(today)))


def identity_info(spark, tables_dir, email: str, today: date = REPORT_DAY) -> DataFrame:
    return directory.identity_info(_wh(spark, tables_dir), _now(today), email)


def link_accounts(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.link_accounts(_wh(spark, tables_dir), _now(today))


def duplicate_identity_emails(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.duplicate_identity_emails(_wh(spark, tables_dir), _now(today))


def management_chain(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.management_chain(_wh(spark, tables_dir), _now(today))


def leaver_residual_access(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return directory.leaver_residual_access(_wh(spark, tables_dir), today)


# Catalog reports -----------------------------------------------------------------------------

def entitlement_relationships(spark, tables_dir) -> DataFrame:
    return catalog.entitlement_relationships(_wh(spark, tables_dir))


def entitlements_catalog(spark, tables_dir, search: str | None = None,
                         min_sensitivity: int | None = None, no_sensitivity: bool = False,
                         source: str | None = None) -> DataFrame:
    return catalog.entitlements_catalog(_wh(spark, tables_dir), search, min_sensitivity,
                                        no_sensitivity, source)


def sensitivity_values(spark, tables_dir) -> DataFrame:
    return catalog.sensitivity_values(_wh(spark, tables_dir))


def map_applications(spark, tables_dir) -> DataFrame:
    return catalog.map_applications(_wh(spark, tables_dir))


def entitlement_closure(spark, tables_dir) -> DataFrame:
    return catalog.entitlement_closure(_wh(spark, tables_dir))


def unused_entitlements(spark, tables_dir, since: date | None = None,
                        today: date = REPORT_DAY) -> DataFrame:
    """Entitlements unused since a day, by default in the last 90 days."""
    since = since or today - timedelta(days=90)
    return catalog.unused_entitlements(_wh(spark, tables_dir), start_of_day(since), _now(today))


def entitlement_holder_counts(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return review.entitlement_holder_counts(wh, _now(today), catalog.entitlement_list(wh))


def approx_entitlement_holders(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return review.approx_entitlement_holders(_wh(spark, tables_dir), _now(today))


# Hierarchies ---------------------------------------------------------------------------------

def org_unit_paths(spark, tables_dir) -> DataFrame:
    return hierarchy.org_unit_paths(_wh(spark, tables_dir))


def org_unit_headcount_rollup(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return hierarchy.org_unit_headcount_rollup(wh, directory.active_identities(wh, _now(today)))


def inherited_access_at(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return hierarchy.inherited_access_at(wh, _now(today), catalog.entitlement_closure(wh))


# Point-in-time access ------------------------------------------------------------------------

def identity_access_snapshot(spark, tables_dir, at: datetime = AUDIT_INSTANT) -> DataFrame:
    return access.identity_access_snapshot(_wh(spark, tables_dir), at)


def account_access_snapshot(spark, tables_dir, at: datetime = AUDIT_INSTANT) -> DataFrame:
    return access.account_access_snapshot(_wh(spark, tables_dir), at)


def identity_access_at(spark, tables_dir, email: str, day: date,
                       today: date = REPORT_DAY) -> DataFrame:
    return access.identity_access_at(_wh(spark, tables_dir), email, day, today)


def account_access_at(spark, tables_dir, source: str, username: str, day: date,
                      today: date = REPORT_DAY) -> DataFrame:
    return access.account_access_at(_wh(spark, tables_dir), source, username, day, today)


def identity_summary_at(spark, tables_dir, email: str, day: date,
                        today: date = REPORT_DAY) -> DataFrame:
    return access.identity_summary_at(_wh(spark, tables_dir), email, day, today)


def identity_to_account_access(spark, tables_dir, email: str, day: date,
                               today: date = REPORT_DAY) -> DataFrame:
    return access.identity_to_account_access(_wh(spark, tables_dir), email, day, today)


def accounts_to_entitlements(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    wh = _wh(spark, tables_dir)
    at = _now(today)
    return access.accounts_to_entitlements(wh, at)


def access_at_many_instants(spark, tables_dir,
                            instants: Sequence[datetime] | None = None) -> DataFrame:
    points = list(instants) if instants is not None else access.month_end_instants(*MONTH_ENDS)
    return access.access_at_many_instants(_wh(spark, tables_dir), points)


def common_entitlements(spark, tables_dir, emails: str, source: str | None = None,
                        today: date = REPORT_DAY) -> DataFrame:
    return access.common_entitlements(_wh(spark, tables_dir), emails, today, source)


# Changes -------------------------------------------------------------------------------------

def compare_access(spark, tables_dir, start: datetime = start_of_day(CHANGES_START),
                   end: datetime = end_of_day(CHANGES_END)) -> DataFrame:
    return access.compare_access(_wh(spark, tables_dir), start, end)


def access_added_count(spark, tables_dir, start: date = CHANGES_START, end: date = CHANGES_END,
                       email: str | None = None) -> DataFrame:
    return access.access_change_count(_wh(spark, tables_dir), start, end, "ADDED", email)


def access_removed_count(spark, tables_dir, start: date = CHANGES_START, end: date = CHANGES_END,
                         email: str | None = None) -> DataFrame:
    return access.access_change_count(_wh(spark, tables_dir), start, end, "REMOVED", email)


def access_changes(spark, tables_dir, start: date = CHANGES_START, end: date = CHANGES_END,
                   email: str | None = None, source: str | None = None,
                   change_type: str | None = None) -> DataFrame:
    return access.access_changes(_wh(spark, tables_dir), start, end, email, source, change_type)


def changed_identities(spark, tables_dir, start: date = CHANGES_START,
                       end: date = CHANGES_END) -> DataFrame:
    return access.changed_identities(_wh(spark, tables_dir), start_of_day(start), end_of_day(end))


def daily_access_changes(spark, tables_dir, start: date = DAILY_CHANGES_START,
                         end: date = REPORT_DAY) -> DataFrame:
    return periods.daily_access_changes(_wh(spark, tables_dir), start, end)


def build_access_periods(spark, tables_dir, output_root: str | None = None) -> DataFrame:
    """Stores the unbroken periods of all access for later lookups and returns them."""
    path = f"{_output_root(spark, output_root, 'access-periods')}/access_periods"
    return periods.store_access_periods(_wh(spark, tables_dir), path)


def investigate_access_changes(spark, tables_dir, start: datetime = start_of_day(CHANGES_START),
                               end: datetime = end_of_day(CHANGES_END)) -> DataFrame:
    from grantlens.plans import audit_functions
    return audit_functions.investigate_access_changes(_wh(spark, tables_dir), start, end)


# Policy coverage -----------------------------------------------------------------------------

def actual_entitlements_daily(spark, tables_dir, start: date = DAILY_START, end: date = REPORT_DAY,
                              policy_source: str = POLICY_SOURCE) -> DataFrame:
    return policy.actual_entitlements_daily(_wh(spark, tables_dir), start, end, policy_source)


def unapproved_entitlements_daily(spark, tables_dir, start: date = DAILY_START,
                                  end: date = REPORT_DAY,
                                  policy_source: str = POLICY_SOURCE) -> DataFrame:
    return policy.unapproved_entitlements_daily(_wh(spark, tables_dir), start, end, policy_source)


def _unapproved(spark, tables_dir, start: date | None = None, end: date = REPORT_DAY,
                policy_source=POLICY_SOURCE) -> DataFrame:
    """Unapproved access by day; without a start, of the two weeks that end on ``end``."""
    start = start or end - timedelta(days=13)
    return policy.unapproved_entitlements_daily(_wh(spark, tables_dir), start, end, policy_source)


def _unapproved_latest(spark, tables_dir, start: date | None, end: date) -> DataFrame:
    """Unapproved access on the newest day of the range that has any."""
    wh = _wh(spark, tables_dir)
    day = policy.newest_unapproved_day(wh, start or end - timedelta(days=13), end, POLICY_SOURCE)
    return policy.unapproved_entitlements_daily(wh, day, day, POLICY_SOURCE)


def unapproved_entitlements_timeseries(spark, tables_dir, start: date = DAILY_START,
                                       end: date = REPORT_DAY,
                                       policy_source: str = POLICY_SOURCE) -> DataFrame:
    return policy.unapproved_entitlements_timeseries(_unapproved(spark, tables_dir, start, end,
                                                                 policy_source))


def affected_identities_latest(spark, tables_dir, start: date | None = None,
                               end: date = REPORT_DAY) -> DataFrame:
    return policy.affected_identities_latest(_unapproved_latest(spark, tables_dir, start, end))


def unapproved_entitlements_latest(spark, tables_dir, start: date | None = None,
                                   end: date = REPORT_DAY) -> DataFrame:
    return policy.unapproved_entitlements_latest(_unapproved_latest(spark, tables_dir, start, end))


def unapproved_by_source_latest(spark, tables_dir, start: date | None = None,
                                end: date = REPORT_DAY) -> DataFrame:
    return policy.unapproved_by_source_latest(_unapproved_latest(spark, tables_dir, start, end))


def unapproved_identities_latest(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return policy.unapproved_identities_latest(
        _unapproved_latest(spark, tables_dir, None, today),
        directory.active_identities(wh, _now(today)))


def granted_vs_unapproved_trend(spark, tables_dir, start: date = DAILY_START,
                                end: date = REPORT_DAY) -> DataFrame:
    wh = _wh(spark, tables_dir)
    actual = policy.actual_entitlements_daily(wh, start, end, POLICY_SOURCE)
    unapproved = policy.unapproved_entitlements_daily(wh, start, end, POLICY_SOURCE)
    return policy.granted_vs_unapproved_trend(
        actual, policy.unapproved_entitlements_timeseries(unapproved))


def unapproved_rate_trend(spark, tables_dir, start: date = DAILY_START,
                          end: date = REPORT_DAY) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return policy.unapproved_rate_trend(
        policy.actual_entitlements_daily(wh, start, end, POLICY_SOURCE),
        policy.unapproved_entitlements_daily(wh, start, end, POLICY_SOURCE))


def unapproved_by_source_trend(spark, tables_dir, start: date | None = None,
                               end: date = REPORT_DAY) -> DataFrame:
    return policy.unapproved_by_source_trend(
        policy.unapproved_entitlements_timeseries(_unapproved(spark, tables_dir, start, end)))


def unapproved_access_age(spark, tables_dir, start: date = DAILY_START,
                          end: date = REPORT_DAY) -> DataFrame:
    return policy.unapproved_access_age(_unapproved(spark, tables_dir, start, end), end)


def policy_coverage_by_application(spark, tables_dir, day: date = REPORT_DAY) -> DataFrame:
    return policy.policy_coverage_by_application(_wh(spark, tables_dir), day, POLICY_SOURCE)


def approx_unapproved_identities_trend(spark, tables_dir, start: date | None = None,
                                       end: date = REPORT_DAY) -> DataFrame:
    return policy.approx_unapproved_identities_trend(_unapproved(spark, tables_dir, start, end))


def approved_not_granted(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return review.approved_not_granted(_wh(spark, tables_dir), _now(today))


def reconcile_wanted_access(spark, tables_dir, output_root: str | None = None,
                            day: date = REPORT_DAY) -> DataFrame:
    """Stores and returns the grants and revocations that the policy asks for at the end of ``day``."""
    from grantlens.operators.reconcile import plan_reconciliation
    return plan_reconciliation(_wh(spark, tables_dir), _output_root(spark, output_root, "reconciliation"),
                               end_of_day(day), POLICY_SOURCE)


def triage_to_identity_access(spark, tables_dir, day: date = REPORT_DAY) -> DataFrame:
    wh = _wh(spark, tables_dir)
    triage = unapproved_identities_latest(spark, tables_dir)
    return access.triage_to_identity_access(wh, triage, end_of_day(day))


# Reviews and quality -------------------------------------------------------------------------

def department_entitlement_matrix(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return review.department_entitlement_matrix(_wh(spark, tables_dir), _now(today))


def peer_outlier_access(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return review.peer_outlier_access(_wh(spark, tables_dir), _now(today))


def mover_residual_access(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return review.mover_residual_access(_wh(spark, tables_dir), _now(today))


def manager_review_worksheet(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return review.manager_review_worksheet(_wh(spark, tables_dir), _now(today))


def sampled_access_review(spark, tables_dir, k: int = 5, seed: int = 7,
                          today: date = REPORT_DAY) -> DataFrame:
    return review.sampled_access_review(
        review.manager_review_worksheet(_wh(spark, tables_dir), _now(today)), k, seed)


def dormant_privileged_accounts(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return review.dormant_privileged_accounts(_wh(spark, tables_dir), today)


def mine_role_candidates(spark, tables_dir, min_share: float = 0.05, today: date = REPORT_DAY) -> DataFrame:
    from grantlens.operators.roles import role_candidates
    return role_candidates(_wh(spark, tables_dir), _now(today), min_share)


def segregation_of_duties_conflicts(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return compliance.segregation_of_duties_conflicts(_wh(spark, tables_dir), _now(today))


def revocations_not_carried_out(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return compliance.revocations_not_carried_out(_wh(spark, tables_dir), _now(today))


def entitlement_owner_orphans(spark, tables_dir, today: date = REPORT_DAY) -> DataFrame:
    return compliance.entitlement_owner_orphans(_wh(spark, tables_dir), _now(today))


def access_review_completion(spark, tables_dir, opened: date = date(2024, 6, 3),
                             deadline: date = date(2024, 6, 21)) -> DataFrame:
    return compliance.access_review_completion(_wh(spark, tables_dir), start_of_day(opened), end_of_day(deadline))


def history_integrity_report(spark, tables_dir) -> DataFrame:
    return quality.history_integrity_report(_wh(spark, tables_dir))


def dangling_references(spark, tables_dir) -> DataFrame:
    return quality.dangling_references(_wh(spark, tables_dir))


# Batch refresh and history -------------------------------------------------------------------

def _output_root(spark, output_root: str | None, purpose: str) -> str:
    from grantlens.session import work_dir
    return output_root or work_dir(spark, purpose)


def build_account_history(spark, tables_dir, output_root: str | None = None) -> DataFrame:
    """Rebuild the account history from the raw extracts and write it to a new location (never
    over its input); returns the stored history."""
    from grantlens.operators.history import build_account_history as build
    wh = _wh(spark, tables_dir)
    path = f"{_output_root(spark, output_root, 'account-history')}/account_history"
    build(wh.account_extracts, wh.extract_runs).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def materialize_policy_snapshots(spark, tables_dir, output_root: str | None = None,
                                 start: date = DAILY_START, end: date = REPORT_DAY,
                                 run_id: str | None = None) -> DataFrame:
    from grantlens.plans import refresh
    return refresh.materialize_policy_snapshots(
        _wh(spark, tables_dir), _output_root(spark, output_root, "snapshots"), start, end,
        POLICY_SOURCE, run_id)


def publish_serving_views(spark, tables_dir, workspace: str | None = None,
                          today: date = REPORT_DAY) -> DataFrame:
    from grantlens.plans import refresh
    return refresh.publish_serving_views(
        _wh(spark, tables_dir), _output_root(spark, workspace, "workspace"), today)


def refresh_policy_reports(spark, tables_dir, snapshot_root: str, start: date = DAILY_START,
                           end: date = REPORT_DAY, today: date = REPORT_DAY) -> DataFrame:
    """Policy reports from the daily snapshots that ``materialize_policy_snapshots`` stored under
    ``snapshot_root``; only names come from the tables."""
    from grantlens.plans import refresh
    return refresh.refresh_policy_reports(spark, snapshot_root, start, end,
                                          active_identities(spark, tables_dir, today))


def refresh_access_warehouse(spark, tables_dir, output_root: str | None = None,
                             today: date = REPORT_DAY, run_id: str | None = None) -> DataFrame:
    from grantlens.plans import refresh
    return refresh.refresh_access_warehouse(
        _wh(spark, tables_dir), _output_root(spark, output_root, "warehouse"), today,
        today - timedelta(days=13), today, POLICY_SOURCE, run_id)


def rebuild_triage_from_raw_exports(spark, tables_dir, output_root: str | None = None,
                                    day: date = REPORT_DAY) -> DataFrame:
    """The triage list for ``day`` from the raw account exports; start a stopped run again with its
    ``output_root`` to go on where it stopped."""
    from grantlens.plans.triage_rebuild import rebuild_triage
    from grantlens.sources.extracts import read_export_files
    exports = read_export_files(spark, f"{tables_dir}/account_extracts.parquet", "parquet")
    return rebuild_triage(_wh(spark, tables_dir), exports, _output_root(spark, output_root, "triage"),
                          end_of_day(day), POLICY_SOURCE)
