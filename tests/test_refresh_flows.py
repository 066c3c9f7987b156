"""Flows that store what they work out: triage from raw exports, directory loads, the account history
kept run by run, reconciliation plans, and the audit functions in SQL."""

from collections import Counter
from datetime import datetime

import pytest
from conftest import data_root, rows_of_spark, same_multiset
from frames import T, warehouse
from pyspark.sql import functions as F

from grantlens.operators import access, policy, reconcile
from grantlens.plans import audit_functions, jobs, triage_rebuild
from grantlens.sources import directory_exports
from grantlens.sources.warehouse import FrameWarehouse, Warehouse

NOW = datetime(2024, 6, 30, 23, 59, 59)
TABLES = ["identity_history", "account_history", "grant_history", "wanted_access", "extract_runs",
          "account_extracts"]


def same(a, b):
    return same_multiset(rows_of_spark(a), rows_of_spark(b))


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, f"{data_root()}/sf0.001")


@pytest.mark.parametrize("stage", triage_rebuild.STAGES)
def test_a_rebuild_stopped_after_any_stage_ends_the_same(wh, tmp_path, monkeypatch, stage):
    want = rows_of_spark(triage_rebuild.rebuild_triage(wh, wh.account_extracts, str(tmp_path / "a"), NOW, "policy"))
    store = triage_rebuild.stored_stage

    def stops(wh, root, name, *more, **options):
        rows = store(wh, root, name, *more, **options)
        if name == stage:
            raise KeyboardInterrupt
        return rows

    monkeypatch.setattr(triage_rebuild, "stored_stage", stops)
    with pytest.raises(KeyboardInterrupt):
        triage_rebuild.rebuild_triage(wh, wh.account_extracts, str(tmp_path / "b"), NOW, "policy")
    monkeypatch.undo()
    nothing = wh.account_extracts.limit(0)  # a finished stage is read, not computed again
    again = triage_rebuild.rebuild_triage(wh, nothing, str(tmp_path / "b"), NOW, "policy")
    assert same_multiset(rows_of_spark(again), want) and want


def test_directory_loads_keep_rows_unchanged_and_replace_each_other(spark, tmp_path):
    # made-up attributes: well-formed values, then text that is not one JSON value
    good = ["{}", " [1, 2] ", "null", '"x"', "-1.5e3", '{"a": 1, "a": 2}', None, "9" * 5000]
    bad = ["", "{} {}", "{", "NaN", "[1,]", "'x'", "01", "1] [2", '"\t"', "{}x"]
    at = [T("2024-01-01 00:00:00"), T("2024-01-02 00:00:00")]
    made = warehouse(
        spark, entitlements=[dict(source="s", entitlement_id=f" E{i} ", attributes=a) for i, a in enumerate(good + bad)]
        + [dict(source=None, entitlement_id="x", attributes="{")],
        grant_history=[dict(account_id="a", entitlement_source="s", entitlement_id="e", valid_from=f, valid_to=t)
                       for f, t in ((at[0], at[1]), (at[0], at[1]), (at[1], at[0]), (at[0], at[0]), (None, at[0]))])
    landing, load = str(tmp_path / "landing"), str(tmp_path / "load")
    for entity, (table, _) in directory_exports.ENTITIES.items():
        made.table(table).write.json(f"{landing}/{entity}", ignoreNullFields=False)
    for _ in range(2):
        report = directory_exports.load_directory_exports(spark, landing, load, "json")
        assert {tuple(r) for r in report.collect()} == {
            ("entitlements", "accepted", len(good)), ("entitlements", "malformed_attributes", len(bad)),
            ("entitlements", "missing_key", 1), ("grants", "accepted", 3), ("grants", "reversed_interval", 1),
            ("grants", "missing_key", 1)}
        stored = directory_exports.accepted_rows(spark, load, "entitlements")
        assert Counter(r["attributes"] for r in stored.collect()) == Counter(good)
        assert same(stored, made.entitlements.where(F.col("attributes").isNull() | F.col("attributes").isin(good[:-2] + good[-1:])))
        rejected = directory_exports.quarantined_rows(spark, load, "grants")
        assert {r["outcome"] for r in rejected.collect()} == {"reversed_interval", "missing_key"}


def _files(path):
    return {str(f.relative_to(path)) for f in path.rglob("part-*") if "_merges" not in f.parts}


def test_carrying_out_a_plan_leaves_exactly_the_approved_access(spark, wh, tmp_path):
    plan = reconcile.plan_reconciliation(wh, str(tmp_path), NOW, "policy").cache()
    assert plan.groupBy("identity_id", "source", "entitlement_id").agg(
        F.count_distinct("action").alias("n")).where("n > 1").count() == 0
    revoked = plan.where("action = 'revoke'").withColumnRenamed("source", "entitlement_source")
    new_account = F.coalesce("account_id", F.concat_ws(":", F.lit("new"), "identity_id"))
    granted = plan.where("action = 'grant'").withColumn("account_id", new_account)
    start, never = F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")
    grants = (wh.grant_history.join(revoked, ["account_id", "entitlement_source", "entitlement_id"], "left_anti")
              .select(*wh.grant_history.columns)
              .union(granted.select("account_id", "source", "entitlement_id", start, never, start)))
    created = granted.where("account_id like 'new:%'").select("account_id", "identity_id").distinct()
    accounts = wh.account_history.unionByName(created.select(
        "*", F.lit("made").alias("source"), F.col("account_id").alias("username"), F.lit("active").alias("status"),
        start.alias("valid_from")), allowMissingColumns=True)
    done = FrameWarehouse(spark, **{t: wh.table(t) for t in TABLES}
                          | {"grant_history": grants, "account_history": accounts})
    key = ["identity_id", "source", "entitlement_id"]
    held = policy.actual_entitlements_daily(done, NOW, NOW, "policy").select(*key).distinct()
    valid = "valid_from <= timestamp_ntz'2024-06-30 23:59:59' and coalesce(valid_to > timestamp_ntz'2024-06-30 23:59:59', true)"
    approved = (wh.wanted_access.where(valid).where("source != 'policy'")
                .join(wh.identity_history.where(valid), "identity_id", "left_semi").select(*key).distinct())
    assert same(held, approved) and held.count() > 0
    assert reconcile.plan_reconciliation(done, str(tmp_path), NOW, "policy").count() == 0


def test_audit_functions_return_their_snapshots(spark, wh):
    audit_functions.register_audit_functions(wh)
    at = jobs.AUDIT_INSTANT
    snapshot, accounts = access.identity_access_snapshot(wh, at), access.account_access_snapshot(wh, at)
    instant = f"TIMESTAMP_NTZ '{at}'"
    assert same(spark.sql(f"SELECT * FROM get_identity_access_snapshot(NULL, {instant})"), snapshot)
    assert same(spark.sql(f"SELECT * FROM get_account_access_snapshot(NULL, NULL, {instant})"), accounts)
    some = snapshot.where("email is not null").select("email").distinct().orderBy("email").limit(3)
    some.createOrReplaceTempView("some_people")
    assert same(spark.sql(f"""SELECT s.* FROM some_people p,
                              LATERAL get_identity_access_snapshot(p.email, {instant}) s"""),
                snapshot.join(some, "email", "left_semi").select(*snapshot.columns))
    one = accounts.orderBy("account_id").first()
    assert same(spark.sql(f"SELECT * FROM get_account_access_snapshot('{one.source}', '{one.username}', {instant})"),
                accounts.where((F.col("source") == one.source) & (F.col("username") == one.username)))
    start, end = datetime(2024, 1, 1), datetime(2024, 6, 29, 23, 59, 59)
    assert same(spark.sql(f"SELECT * FROM compare_access_between_dates(DATE '2024-01-01', TIMESTAMP_NTZ '{end}')"),
                access.compare_access(wh, start, end))


def test_investigation_shows_all_access_of_changed_people(spark, wh):
    start, end = datetime(2024, 1, 1), datetime(2024, 6, 29, 23, 59, 59)
    rows = audit_functions.investigate_access_changes(wh, start, end).collect()
    changes = {(r.identity_id, r.via_source, r.entitlement_id, r.change_type)
               for r in access.compare_access(wh, start, end).collect()}
    assert {(r.identity_id, r.entitlement_source, r.entitlement_id, r.change_type)
            for r in rows if r.change_type != "UNCHANGED"} == changes
    people = {c[0] for c in changes}
    held = [r for r in access.identity_access_snapshot(wh, end).collect() if r.identity_id in people]
    assert len([r for r in rows if r.change_type != "REMOVED"]) == len(held)
    assert audit_functions.investigate_access_changes(wh, end, end).count() == 0
