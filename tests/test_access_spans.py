"""Access over several instants: right at every one, and not expanded before the joins."""

from datetime import date, datetime

from frames import T, warehouse
from grantlens.functions.temporal import end_of_day
from grantlens.operators import access


def handed_over_account(spark):
    """An account that belongs to j for a day, with repeated and overlapping grants."""
    identity = {"identity_kind": "human", "employment_status": "active", "valid_from": T("2024-01-01")}
    account = {"source": "hr", "username": "u", "status": "active"}
    grant = {"account_id": "a", "entitlement_source": "git", "entitlement_id": "e"}
    return warehouse(
        spark,
        identity_history=[{"identity_id": "i", "display_name": "I", **identity},
                          {"identity_id": "j", "display_name": "J", **identity}],
        account_history=[
            {"account_id": "a", "identity_id": "i", "valid_from": T("2024-01-01"), **account},
            {"account_id": "a", "identity_id": "j", "valid_from": T("2024-06-03"), "valid_to": T("2024-06-04"),
             **account}],
        grant_history=[
            {"valid_from": T("2024-05-01"), "valid_to": T("2024-06-02"), **grant},
            {"valid_from": T("2024-05-09"), "valid_to": None, **grant},
            {"valid_from": T("2024-05-09"), "valid_to": None, **grant}],
        wanted_access=[{"identity_id": "i", "source": "git", "entitlement_id": "e", "valid_from": T("2024-06-02"),
                        "valid_to": T("2024-06-03")}])


def test_owner_and_start_at_every_instant(spark):
    wh = handed_over_account(spark)
    instants = [end_of_day(date(2024, 6, d)) for d in (1, 2, 3, 4, 4)]
    expected = [(1, "i", datetime(2024, 5, 1)), (2, "i", datetime(2024, 5, 9)), (3, "j", datetime(2024, 5, 9)),
                (4, "i", datetime(2024, 5, 9))]
    for rows in (access.access_at(wh, instants), access.access_at_many_instants(wh, instants)):
        assert sorted((r.as_of.day, r.identity_id, r.access_granted_date) for r in rows.collect()) == expected


def test_people_and_accounts_are_never_broadcast(spark):
    rows = access.access_at_many_instants(
        handed_over_account(spark), [end_of_day(date(2024, 6, d)) for d in (1, 2, 3)])
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") >= 2
