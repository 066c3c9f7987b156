"""Published tables, daily snapshots and the reports read from them."""

from datetime import date, timedelta

import pytest
from conftest import data_root, rows_of_spark, same_multiset
from pyspark.sql import functions as F

from grantlens.operators import policy
from grantlens.plans import jobs, refresh
from grantlens.sources.warehouse import FrameWarehouse, Warehouse

TABLES = ["identity_history", "account_history", "grant_history", "wanted_access", "entitlements"]
DAY = date(2024, 6, 30)


def same(a, b):
    return same_multiset(rows_of_spark(a), rows_of_spark(b))


def test_serving_views_are_replaced_whole(spark, tmp_path):
    folder = f"{data_root()}/sf0.001"
    for _ in range(2):
        sizes = {r["view_name"]: r["row_count"]
                 for r in jobs.publish_serving_views(spark, folder, str(tmp_path)).collect()}
    for view in ("active_identities", "current_accounts", "identity_entitlements"):
        want = getattr(jobs, view)(spark, folder)
        assert same(spark.table(f"{refresh.SERVING}.{view}"), want) and sizes[view] == want.count()
    assert len(sizes) == 6


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Snapshots of five days."""
    root = str(tmp_path_factory.mktemp("snapshots"))
    refresh.materialize_policy_snapshots(Warehouse(spark, f"{data_root()}/sf0.001"), root,
                                         DAY - timedelta(days=4), DAY, "policy")
    return root


def test_a_stopped_run_goes_on_at_the_next_day(spark, tmp_path, monkeypatch):
    wh, root, first = Warehouse(spark, f"{data_root()}/sf0.001"), str(tmp_path), DAY - timedelta(days=4)
    log, written = refresh.dt, []

    def stops_after_three_days(day):
        written.append(day)
        if len(set(written)) > 3:
            raise KeyboardInterrupt
        return log(day)

    monkeypatch.setattr(refresh, "dt", stops_after_three_days)
    with pytest.raises(KeyboardInterrupt):
        refresh.materialize_policy_snapshots(wh, root, first, DAY, "policy", run_id="r")
    monkeypatch.undo()
    assert refresh._finished_days(spark, f"{root}/_finished_days", "r") == {first + timedelta(days=i) for i in range(3)}
    nobody = FrameWarehouse(spark, **{t: wh.table(t).limit(0) if t == "grant_history" else wh.table(t) for t in TABLES})
    refresh.materialize_policy_snapshots(nobody, root, first, DAY, "policy", run_id="r")
    kept = refresh.read_snapshot(spark, root, "actual_entitlements_daily", first, DAY)
    assert same(kept.select(*policy.DAILY_KEY),
                policy.actual_entitlements_daily(wh, first, first + timedelta(days=2), "policy").select(*policy.DAILY_KEY))


def test_a_day_that_became_empty_is_replaced(spark, tmp_path):
    wh, root = Warehouse(spark, f"{data_root()}/sf0.001"), str(tmp_path)
    assert refresh.materialize_policy_snapshots(wh, root, DAY, DAY, "policy").count() > 0
    none = FrameWarehouse(spark, identity_history=wh.identity_history)
    assert refresh.materialize_policy_snapshots(none, root, DAY, DAY, "policy").count() == 0


def test_policy_reports_read_stored_days_only(spark, stored):
    folder, first = f"{data_root()}/sf0.001", DAY - timedelta(days=4)
    wide = jobs.refresh_policy_reports(spark, folder, stored)
    assert [r[0] for r in wide.select("snapshot_date").orderBy("snapshot_date").collect()] == [
        first + timedelta(days=i) for i in range(5)]
    for report in ("unapproved_rate_trend", "granted_vs_unapproved_trend"):
        assert same(spark.table(f"{refresh.REPORTS}.{report}"), getattr(jobs, report)(spark, folder, first, DAY))
    for report in ("unapproved_identities_latest", "unapproved_by_source_latest", "affected_identities_latest",
                   "unapproved_entitlements_latest"):
        assert same(spark.table(f"{refresh.REPORTS}.{report}"), getattr(jobs, report)(spark, folder))
    assert same(spark.table(f"{refresh.REPORTS}.unapproved_by_source_trend"),
                jobs.unapproved_entitlements_timeseries(spark, folder, first, DAY))
    narrow = jobs.refresh_policy_reports(spark, folder, stored, DAY, DAY)
    assert same(narrow, wide.where(F.col("snapshot_date") == F.lit(DAY)))
    assert jobs.refresh_policy_reports(spark, folder, stored, date(2020, 1, 1), date(2020, 1, 9)).count() == 0
    assert jobs.refresh_policy_reports(spark, folder, f"{stored}/nothing-here").count() == 0


def test_later_grants_change_no_report_until_their_day_is_stored_again(spark, tmp_path):
    folder, root = f"{data_root()}/sf0.001", str(tmp_path)
    wh = Warehouse(spark, folder)
    refresh.materialize_policy_snapshots(wh, root, DAY, DAY, "policy")
    before = jobs.refresh_policy_reports(spark, folder, root, DAY, DAY).collect()
    fewer = FrameWarehouse(spark, **{t: wh.table(t) for t in TABLES}
                           | {"grant_history": wh.grant_history.where("entitlement_source = 'github'")})
    active = jobs.active_identities(spark, folder)
    assert refresh.refresh_policy_reports(spark, root, DAY, DAY, active).collect() == before
    refresh.materialize_policy_snapshots(fewer, root, DAY, DAY, "policy")
    after = refresh.refresh_policy_reports(spark, root, DAY, DAY, active).collect()
    assert after[0]["granted_count"] < before[0]["granted_count"]
