"""Laws of the change, policy and quality reports on the smallest tables, plus brute-force checks."""

import itertools
import os
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from grantlens.functions.temporal import end_of_day, start_of_day
from grantlens.operators import access, periods, policy, quality, review
from grantlens.sources.warehouse import Warehouse

from conftest import data_root
from frames import frame

START, END = start_of_day(date(2024, 1, 1)), end_of_day(date(2024, 6, 29))


def _wh(spark):
    return Warehouse(spark, os.path.join(data_root(), "sf0.001"))


def _keys(df):
    return {tuple(r) for r in df.select("identity_id", "entitlement_source", "entitlement_id").distinct().collect()}


def test_compare_access_laws(spark):
    wh = _wh(spark)
    fwd = access.compare_access_keys(wh, START, END)
    back = access.compare_access_keys(wh, END, START)
    flip = {"ADDED": "REMOVED", "REMOVED": "ADDED"}
    f = {(r.identity_id, r.via_source, r.entitlement_id, r.change_type) for r in fwd.collect()}
    b = {(r.identity_id, r.via_source, r.entitlement_id, flip[r.change_type]) for r in back.collect()}
    assert f == b
    assert access.compare_access_keys(wh, END, END).count() == 0
    s0, s1 = _keys(access.access_at(wh, [START])), _keys(access.access_at(wh, [END]))
    added = {(i, s, e) for i, s, e, c in f if c == "ADDED"}
    removed = {(i, s, e) for i, s, e, c in f if c == "REMOVED"}
    assert (s0 - removed) | added == s1


def test_daily_access_changes_match_snapshots(spark):
    wh = _wh(spark)
    first, last = date(2024, 6, 20), date(2024, 6, 30)
    got = {r.snapshot_date: (r.added, r.removed)
           for r in periods.daily_access_changes(wh, first, last).collect()}
    d, prev = first, _keys(access.access_at(wh, [end_of_day(first - timedelta(days=1))]))
    while d <= last:
        cur = _keys(access.access_at(wh, [end_of_day(d)]))
        assert got[d] == (len(cur - prev), len(prev - cur)), d
        prev, d = cur, d + timedelta(days=1)


def test_unapproved_is_subset_and_series_sums(spark):
    wh = _wh(spark)
    a = policy.actual_entitlements_daily(wh, date(2024, 6, 17), date(2024, 6, 30), "policy")
    u = policy.unapproved_entitlements_daily(wh, date(2024, 6, 17), date(2024, 6, 30), "policy")
    assert u.subtract(a).count() == 0
    total = policy.unapproved_entitlements_timeseries(u).agg(F.sum("unapproved_entitlement_count")).first()[0]
    assert total == u.count()


def test_unapproved_access_age_brute_force(spark):
    wh = _wh(spark)
    first, last = date(2024, 6, 17), date(2024, 6, 30)
    u = policy.unapproved_entitlements_daily(wh, first, last, "policy")
    by_key = {}
    for r in u.collect():
        by_key.setdefault((r.identity_id, r.account_id, r.source, r.entitlement_id), set()).add(r.snapshot_date)
    want = {}
    for k, days in by_key.items():
        if last in days:
            d = last
            while d - timedelta(days=1) in days:
                d -= timedelta(days=1)
            want[k] = (d, (last - d).days + 1)
    got = {(r.identity_id, r.account_id, r.source, r.entitlement_id): (r.first_unapproved_date, r.streak_days)
           for r in policy.unapproved_access_age(u, last).collect()}
    assert got == want


def test_overlapping_pairs_brute_force(spark):
    rng = random.Random(5)
    base = datetime(2024, 1, 1)
    rows = []
    for _ in range(120):
        s = base + timedelta(days=rng.randint(0, 20))
        e = None if rng.random() < 0.2 else s + timedelta(days=rng.randint(1, 6))
        rows.append(dict(account_id=f"a{rng.randint(0, 4)}", entitlement_source="ad",
                         entitlement_id="e", valid_from=s, valid_to=e, recorded_at=s))
    df = frame(spark, "grant_history", rows)
    got = quality.overlapping_pairs(df, ["account_id", "entitlement_source", "entitlement_id"]).first()[0]
    far = datetime(9999, 1, 1)
    want = sum(1 for x, y in itertools.combinations(rows, 2)
               if x["account_id"] == y["account_id"]
               and x["valid_from"] < (y["valid_to"] or far) and y["valid_from"] < (x["valid_to"] or far))
    assert got == want


def test_sample_is_bounded_deterministic_and_from_population(spark):
    wh = _wh(spark)
    ws = review.manager_review_worksheet(wh, end_of_day(date(2024, 6, 30)))
    one = review.sampled_access_review(ws, 5, 11).collect()
    two = review.sampled_access_review(ws, 5, 11).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, two))
    key = lambda r: (r.identity_id, r.via_source, r.via_account, r.entitlement_source, r.entitlement_id)
    population = {key(r): r for r in ws.collect()}
    sizes = {}
    for r in ws.collect():
        sizes[r.reviewer_id] = sizes.get(r.reviewer_id, 0) + 1
    per = {}
    for r in one:
        assert key(r) in population
        per[r.reviewer_id] = per.get(r.reviewer_id, 0) + 1
    assert per == {k: min(5, n) for k, n in sizes.items()}


def test_approx_holders_within_bound(spark):
    wh = _wh(spark)
    at = end_of_day(date(2024, 6, 30))
    exact = {(r.entitlement_source, r.entitlement_id): r.n for r in access.identity_entitlements(wh, at)
             .groupBy("entitlement_source", "entitlement_id")
             .agg(F.count_distinct("identity_id").alias("n")).collect()}
    approx = {(r.entitlement_source, r.entitlement_id): r.approx_holders
              for r in review.approx_entitlement_holders(wh, at).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n + 1 for k, n in exact.items())
