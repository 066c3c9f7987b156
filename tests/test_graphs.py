"""Hierarchy walks against plain-Python walks on small graphs with cycles and dangling links."""

from collections import deque
from datetime import date

from grantlens.functions.temporal import end_of_day
from grantlens.operators import catalog, directory, hierarchy

from frames import T, warehouse

NOW = end_of_day(date(2024, 6, 30))


def _ident(i, manager, status="active", unit=None):
    return dict(identity_id=i, identity_kind="human", display_name=i.upper(), email=f"{i}@x",
                employment_status=status, manager_id=manager, org_unit_id=unit,
                valid_from=T("2023-01-01 00:00:00"), recorded_at=T("2023-01-01 00:00:00"))


def test_management_chain_stops_at_repeats(spark):
    people = [_ident("a", None), _ident("b", "a"), _ident("c", "b"), _ident("s", "s"),
              _ident("x", "y"), _ident("y", "x"), _ident("g", "ghost")]
    wh = warehouse(spark, identity_history=people)
    got = {(r.identity_id, r.manager_id, r.level) for r in directory.management_chain(wh, NOW).collect()}
    assert got == {("b", "a", 1), ("c", "b", 1), ("c", "a", 2), ("x", "y", 1), ("y", "x", 1)}


def test_org_paths_and_rollup(spark):
    units = [dict(org_unit_id="r", parent_org_unit_id=None, org_unit_name="Root ", org_unit_type="company"),
             dict(org_unit_id="d", parent_org_unit_id="r", org_unit_name="Div", org_unit_type="division"),
             dict(org_unit_id="t", parent_org_unit_id="d", org_unit_name="Team", org_unit_type="team"),
             dict(org_unit_id="p", parent_org_unit_id="q", org_unit_name="P", org_unit_type=None),
             dict(org_unit_id="q", parent_org_unit_id="p", org_unit_name="Q", org_unit_type="team"),
             dict(org_unit_id="o", parent_org_unit_id="nowhere", org_unit_name="O", org_unit_type="team")]
    people = [_ident("a", None, unit="t"), _ident("b", None, unit="d"), _ident("c", None, unit="p"),
              _ident("d", None, unit="q"), _ident("e", None, status="terminated", unit="t"),
              _ident("f", None, unit="unknown")]
    wh = warehouse(spark, org_units=units, identity_history=people)
    paths = {r.org_unit_id: (r.org_unit_path, r.depth) for r in hierarchy.org_unit_paths(wh).collect()}
    assert paths == {"r": ("Root ", 0), "d": ("Root /Div", 1), "t": ("Root /Div/Team", 2),
                     "p": (None, None), "q": (None, None), "o": (None, None)}
    active = directory.active_identities(wh, NOW)
    roll = {r.org_unit_id: (r.direct_count, r.total_count)
            for r in hierarchy.org_unit_headcount_rollup(wh, active).collect()}
    assert roll == {"r": (0, 2), "d": (1, 2), "t": (1, 1), "p": (1, 2), "q": (1, 2), "o": (0, 0)}


def _bfs_closure(edges):
    out = {}

    for src in {s for s, _, _ in edges}:
        adj = {}
        for s, p, c in edges:
            if s == src:
                adj.setdefault(p, set()).add(c)
        for start in {p for s, p, _ in edges if s == src}:
            seen, q = {}, deque([(c, 1) for c in adj.get(start, ())])
            while q:
                n, d = q.popleft()
                if n in seen:
                    continue
                seen[n] = d
                q.extend((c, d + 1) for c in adj.get(n, ()))
            for n, d in seen.items():
                out[(src, start, n)] = d
    return out


def test_entitlement_closure_matches_bfs(spark):
    edges = [("ad", "a", "b"), ("ad", "b", "c"), ("ad", "c", "a"), ("ad", "c", "d"), ("ad", "a", "b"),
             ("okta", "a", "z"), ("ad", "x", "x"), ("ad", "d", "missing")]
    wh = warehouse(spark, entitlement_links=[
        dict(source=s, parent_entitlement_id=p, child_entitlement_id=c) for s, p, c in edges])
    got = {(r.source, r.ancestor_id, r.descendant_id): r.distance
           for r in catalog.entitlement_closure(wh).collect()}
    assert got == _bfs_closure(edges)
