"""Daily access and its reports: no table of people or accounts is sent to every task."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from grantlens.operators import policy
from grantlens.plans import refresh
from test_access_spans import handed_over_account

DAYS = (date(2024, 6, 1), date(2024, 6, 4))

# each report of (actual, unapproved), with the small joins of daily totals that it may broadcast
REPORTS = {
    "actual_entitlements_daily": (lambda actual, unapproved: actual, 0),
    "unapproved_entitlements_daily": (lambda actual, unapproved: unapproved, 0),
    "unapproved_rate_trend": (lambda actual, unapproved: policy.unapproved_rate_trend(actual, unapproved), 1),
    "unapproved_entitlements_timeseries": (
        lambda actual, unapproved: policy.unapproved_entitlements_timeseries(unapproved), 0),
    "approx_unapproved_identities_trend": (
        lambda actual, unapproved: policy.approx_unapproved_identities_trend(unapproved), 0),
    "granted_vs_unapproved_trend": (lambda actual, unapproved: policy.granted_vs_unapproved_trend(
        actual, policy.unapproved_entitlements_timeseries(unapproved)), 0),
    "unapproved_access_age": (lambda actual, unapproved: policy.unapproved_access_age(unapproved, DAYS[1]), 0),
    "unapproved_by_source_trend": (lambda actual, unapproved: policy.unapproved_by_source_trend(
        policy.unapproved_entitlements_timeseries(unapproved)), 0),
}


@pytest.mark.parametrize("name", REPORTS)
def test_histories_are_never_broadcast(spark, name):
    wh = handed_over_account(spark)
    report, totals = REPORTS[name]
    rows = report(policy.actual_entitlements_daily(wh, *DAYS, "policy"),
                  policy.unapproved_entitlements_daily(wh, *DAYS, "policy"))
    assert rows._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") <= totals


def test_access_of_several_days_is_one_row_until_expanded(spark):
    held = policy.held_days(handed_over_account(spark), *DAYS, "policy").collect()
    assert sorted((r.identity_id, sorted(t.day for t in r.held)) for r in held) == [("i", [1, 2, 4]), ("j", [3])]


def test_unapproved_days(spark):
    wh = handed_over_account(spark)
    rows = policy.unapproved_entitlements_daily(wh, *DAYS, "policy").collect()
    assert sorted((r.snapshot_date.day, r.identity_id) for r in rows) == [(1, "i"), (3, "j"), (4, "i")]


def test_days_are_kept_as_dates(spark):
    wh = handed_over_account(spark)
    rows = policy.with_unapproved_days(policy.held_days(wh, *DAYS, "policy"), wh, *DAYS)
    assert {c: t for c, t in rows.dtypes if t.startswith("array")} == {"held": "array<date>", "unapproved": "array<date>"}


def test_two_weeks_of_snapshots_are_worked_out_in_one_pass(spark, tmp_path, monkeypatch):
    passes, held_days = [], policy.held_days
    monkeypatch.setattr(policy, "held_days", lambda wh, *days: passes.append(days) or held_days(wh, *days))
    refresh.materialize_policy_snapshots(handed_over_account(spark), str(tmp_path), date(2024, 5, 22), DAYS[1], "policy")
    assert passes == [(date(2024, 5, 22), DAYS[1], "policy")]


def test_stored_days_are_small_files(spark, tmp_path):
    refresh.materialize_policy_snapshots(handed_over_account(spark), str(tmp_path), *DAYS, "policy")
    for table in refresh.SNAPSHOT_SCHEMAS:
        files = list((tmp_path / "snapshots" / table).glob("*/*.parquet"))
        assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression
                          for f in files if pq.ParquetFile(f).metadata.num_row_groups} == {"ZSTD"}


def test_newest_day_is_the_last_one_with_rows(spark, tmp_path):
    root = str(tmp_path)
    refresh.materialize_policy_snapshots(handed_over_account(spark), root, *DAYS, "policy")
    for end, newest in ((4, 4), (3, 3), (2, 1)):  # nothing is unapproved on the second day
        stored = refresh.read_snapshot(spark, root, "unapproved_entitlements_daily", DAYS[0], date(2024, 6, end))
        assert [r.snapshot_date.day for r in refresh.newest_day(stored).collect()] == [newest]
    assert refresh.newest_day(stored.limit(0)).isEmpty()
