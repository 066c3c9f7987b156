"""Access periods against brute force on random histories, and lookups in stored periods.

All people, accounts and grants here are made up for the tests.
"""

import io
import random
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta

from conftest import data_root

from grantlens.operators import access, periods
from grantlens.plans import jobs
from grantlens.sources.warehouse import Warehouse

from frames import warehouse

START = datetime(2024, 1, 1)


def _at(hours):
    return None if hours is None else START + timedelta(hours=hours)


def _interval(chance, longest=400):
    """Mostly short, sometimes open, empty or reversed."""
    start = chance.randrange(0, 500, 12)
    end = chance.choice([None, start, start - 12] + [start + chance.randrange(12, longest, 12)] * 9)
    return dict(valid_from=_at(start), valid_to=_at(end))


def _histories(chance):
    people, accounts = ["i1", "i2", "i3", None, "nobody"], ["a1", "a2", "a3"]
    versions = {(a, r["valid_from"]): dict(account_id=a, source="ad", username=a, status="active",
                                           identity_id=chance.choice(people), **r)
                for a in accounts for r in (_interval(chance) for _ in range(6))}
    return dict(
        identity_history=[dict(identity_id=p, display_name=p, **_interval(chance))
                          for p in people[:3] for _ in range(4)],
        account_history=list(versions.values()) * 2,
        grant_history=[dict(account_id=chance.choice(accounts), entitlement_source="ad",
                            entitlement_id=chance.choice(["e1", "e2"]), **_interval(chance, 100))
                       for _ in range(25)])


def test_periods_equal_snapshots_at_every_hour_of_change(spark):
    chance = random.Random(8)
    for _ in range(4):
        tables = _histories(chance)
        wh = warehouse(spark, **tables)
        rows = [tuple(r) for r in periods.access_periods(wh).collect()]
        instants = [_at(h) for h in range(-12, 950, 12)]
        held = {(r["as_of"], r["identity_id"], r["entitlement_source"], r["entitlement_id"])
                for r in access.access_at(wh, instants).collect()}
        assert held == {(t, *key) for *key, a, b in rows for t in instants if a <= t and (b is None or t < b)}
        for *key, a, b in rows:
            assert b is None or a < b
            assert not any(other[:3] == tuple(key) and other[3] > a and b is not None and other[3] <= b
                           for other in rows)
    assert held


def test_gaps_within_a_day_are_no_daily_change(spark):
    spans = [("2024-05-01 00:00:00", "2024-06-02 10:00:00"), ("2024-06-02 12:00:00", "2024-06-03 23:59:59"),
             ("2024-06-05 08:00:00", "2024-06-05 09:00:00"), ("2024-06-06 23:59:59", None)]
    always = dict(valid_from=_at(-9000), valid_to=None)
    wh = warehouse(
        spark, identity_history=[dict(identity_id="i", **always)],
        account_history=[dict(account_id="a", source="ad", username="a", identity_id="i", **always)],
        grant_history=[dict(account_id="a", entitlement_source="ad", entitlement_id="e",
                            valid_from=datetime.fromisoformat(a), valid_to=b and datetime.fromisoformat(b))
                       for a, b in spans])
    got = {r["snapshot_date"].day: (r["added"], r["removed"])
           for r in periods.daily_access_changes(wh, date(2024, 6, 1), date(2024, 6, 7)).collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (0, 1), 4: (0, 0), 5: (0, 0), 6: (1, 0), 7: (0, 0)}


def test_lookups_in_stored_periods(spark, tmp_path):
    wh = Warehouse(spark, f"{data_root()}/sf0.001")
    stored = jobs.build_access_periods(spark, f"{data_root()}/sf0.001", str(tmp_path))
    at = jobs.AUDIT_INSTANT
    want = access.identity_access_snapshot(wh, at).selectExpr(
        "identity_id", "entitlement_source", "entitlement_id").distinct()
    got = periods.held_at(stored, at)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 < got.count()


def test_one_persons_grants_are_narrowed_before_they_are_aggregated(spark):
    shown = io.StringIO()
    with redirect_stdout(shown):
        jobs.identity_access_at(spark, f"{data_root()}/sf0.001", "nobody@corp.example", "2024-03-15").explain()
    lines = shown.getvalue().splitlines()
    earliest = next(i for i, line in enumerate(lines) if "functions=[min(valid_from" in line)
    scan = next(i for i, line in enumerate(lines) if "grant_history.parquet" in line)
    assert any("LeftSemi" in line for line in lines[earliest:scan])
