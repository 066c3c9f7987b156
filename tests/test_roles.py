"""Role mining against brute force over all subsets. All holdings here are made up for the tests."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

from frames import warehouse

from grantlens.operators import roles


def brute_force(people, least):
    """Every set that is what all its holders have in common."""
    found = {}
    for size in range(1, 9):
        for members in combinations(range(8), size):
            holders = [p for p in people if set(members) <= p]
            if len(holders) >= least and set.intersection(*holders) == set(members):
                found[members] = len(holders)
    return found


def test_closed_sets_equal_brute_force(spark, monkeypatch):
    chance = random.Random(6)
    monkeypatch.setattr(roles, "SETS_AT_ONCE", 5)
    for share, shared in ((0.3, set()), (0.6, {0}), (0.5, {3, 5})):
        people = [{i for i in range(8) if chance.random() < share} | shared for _ in range(40)] + [{1, 2, 7}] * 6
        rows = spark.createDataFrame([(sorted(p), n) for p, n in Counter(map(frozenset, people)).items() if p],
                                     "items array<int>, people bigint")
        found = roles.closed_sets(rows, 8, 3).collect()
        assert {tuple(r["members"]): r["holders"] for r in found} == brute_force([p for p in people if p], 3)
        assert len(found) == len({tuple(r["members"]) for r in found}) > 10


def test_candidates_ignore_repeats_and_count_people(spark):
    always = dict(valid_from=datetime(2020, 1, 1), valid_to=None)
    held = {"p1": "abc", "p2": "abc", "p3": "ab", "p4": "d"}
    wh = warehouse(
        spark, identity_history=[dict(identity_id=p, employment_status="active", **always) for p in [*held, "idle"]],
        account_history=[dict(account_id=f"{p}{k}", source="s", username=p, identity_id=p, **always)
                         for p in held for k in "xy"],
        grant_history=[dict(account_id=f"{p}{k}", entitlement_source="s", entitlement_id=e, **always)
                       for p, es in held.items() for e in es for k in "xy"] * 2)
    found = {tuple(r) for r in roles.role_candidates(wh, datetime(2024, 1, 1), 0.5).collect()}
    assert found == {("s:a | s:b", 2, 3, 0.75), ("s:a | s:b | s:c", 3, 2, 0.5)}
    assert roles.role_candidates(warehouse(spark), datetime(2024, 1, 1)).count() == 0
