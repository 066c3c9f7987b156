"""Hand-written edge cases for validity, clamping, JSON attributes, search and stale accounts."""

from datetime import date

from pyspark.sql import functions as F

from grantlens.functions.attributes import has_member, json_string_member, sensitivity
from grantlens.functions.text import like_pattern, normalized_email
from grantlens.functions.temporal import clamp_to_yesterday, end_of_day
from grantlens.operators import access, catalog, directory
from grantlens.operators.policy import rounded_share

from frames import T, warehouse


def test_sensitivity_parsing(spark):
    cases = [
        ('{"sensitivity":3}', 3), ('{"sensitivity":"3"}', 3), ('{"sensitivity":"007"}', 7),
        ('{"sensitivity":3.0}', None), ('{"sensitivity":-1}', None), ('{"sensitivity":"3\\n"}', None),
        ('{"sensitivity":" 2"}', None), ('{"sensitivity":"99999999999"}', None),
        ('{"sensitivity":"high"}', None), ('{"sensitivity":null}', None), ("{}", None), (None, None),
        ("not json", None),
    ]
    df = spark.createDataFrame(cases, "a string, want int")
    got = df.select(sensitivity(F.col("a")).alias("s"), "want").collect()
    assert [r.s for r in got] == [r.want for r in got]


def test_no_sensitivity_and_description(spark):
    df = spark.createDataFrame(
        [('{"sensitivity":null,"description":"x"}',), ("{}",), (None,), ('{"description":5}',),
         ("[1,2]",)], "a string")
    rows = df.select(has_member(F.col("a"), "sensitivity").alias("has"),
                     json_string_member(F.col("a"), "description").alias("d")).collect()
    assert [r.has for r in rows] == [True, False, False, False, False]
    assert [r.d for r in rows] == ["x", None, None, None, None]


def test_like_pattern_keeps_wildcards_and_drops_stray_backslashes():
    assert like_pattern("a_b") == "%a_b%"
    assert like_pattern("CORP\\adm") == "%CORPadm%"
    assert like_pattern("50\\%") == "%50\\%%"


def test_normalized_email(spark):
    df = spark.createDataFrame([("  A@B.c\t",), ("\n",), (None,)], "e string")
    assert [r[0] for r in df.select(normalized_email("e")).collect()] == ["a@b.c", None, None]


def test_clamp_to_yesterday():
    assert clamp_to_yesterday(date(2024, 7, 5), date(2024, 6, 30)) == date(2024, 6, 29)
    assert clamp_to_yesterday(date(2024, 3, 1), date(2024, 6, 30)) == date(2024, 3, 1)


def test_rounded_share_is_exact(spark):
    df = spark.createDataFrame([(1234496, 10000000), (0, 5), (1, 3), (2, 3), (1, 0)], "u long, g long")
    got = [r[0] for r in df.select(rounded_share(F.col("u"), F.col("g"))).collect()]
    assert got == [0.1234, 0.0, 0.3333, 0.6667, None]


def _accounts(**over):
    base = dict(account_id="ad:u1", source="ad", username="u1", identity_id="i1", status="active",
                created_at=T("2020-01-01 00:00:00"), valid_from=T("2023-01-01 00:00:00"),
                recorded_at=T("2023-01-01 00:00:00"))
    base.update(over)
    return base


def test_stale_cutoff_is_midnight_and_never_used_is_not_stale(spark):
    wh = warehouse(spark, account_history=[
        _accounts(account_id="ad:a", username="a", last_login_at=T("2024-06-22 23:59:59")),
        _accounts(account_id="ad:b", username="b", last_login_at=T("2024-06-23 00:00:00")),
        _accounts(account_id="ad:c", username="c", last_login_at=None),
        _accounts(account_id="ad:d", username="d", last_login_at=T("2020-01-01 00:00:00"),
                  disabled_at=T("2021-01-01 00:00:00")),
    ])
    got = [r.account_id for r in directory.stale_accounts(wh, date(2024, 6, 30), 7).collect()]
    assert got == ["ad:a"]


def test_end_of_day_misses_the_last_fraction_of_a_second(spark):
    ident = dict(identity_id="i1", identity_kind="human", display_name="P", email="p@x",
                 employment_status="active", valid_from=T("2023-01-01 00:00:00"),
                 recorded_at=T("2023-01-01 00:00:00"))
    grants = [dict(account_id="ad:u1", entitlement_source="ad", entitlement_id=e, valid_from=vf,
                   recorded_at=vf)
              for e, vf in (("e1", T("2024-03-15 23:59:59")), ("e2", T("2024-03-15 23:59:59.500000")))]
    wh = warehouse(spark, identity_history=[ident], account_history=[_accounts()],
                   grant_history=grants, entitlements=[], app_mappings=[], org_units=[])
    rows = access.identity_access_at(wh, "p@x", date(2024, 3, 15), date(2024, 6, 30)).collect()
    assert [r.entitlement_id for r in rows] == ["e1"]
    later = access.identity_access_at(wh, "p@x", date(2024, 9, 1), date(2024, 6, 30)).collect()
    yesterday = access.identity_access_at(wh, "p@x", date(2024, 6, 29), date(2024, 6, 30)).collect()
    assert later == yesterday


def test_catalog_search_wildcards_and_fan_out(spark):
    ents = [dict(entitlement_id="x1", source="ad", kind="group", name="axb", display_name=None,
                 attributes=None),
            dict(entitlement_id="x1", source="okta", kind="role", name="other", display_name="O",
                 attributes='{"sensitivity":4}'),
            dict(entitlement_id="x1", source="okta", kind="role", name="other", display_name="O",
                 attributes='{"sensitivity":4}')]
    links = [dict(source="ad", parent_entitlement_id="x1", child_entitlement_id="missing")]
    wh = warehouse(spark, entitlements=ents, entitlement_links=links, app_mappings=[])
    assert [r.entitlement_name for r in catalog.entitlements_catalog(wh, search="a_b").collect()] == ["axb"]
    assert catalog.entitlements_catalog(wh, search="CORP\\adm").count() == 0
    assert catalog.entitlement_list(wh).count() == 2
    assert catalog.entitlement_relationships(wh).count() == 2


def test_map_applications_prefers_manual_then_lowest_name(spark):
    ents = [dict(entitlement_id="e", source="ad", kind="group", name="n")]
    maps = [dict(source="ad", entitlement_id="e", app_name="B", app_mapping_source="manual"),
            dict(source="ad", entitlement_id="e", app_name="A", app_mapping_source="rule"),
            dict(source="ad", entitlement_id="e", app_name="0", app_mapping_source="Manual")]
    wh = warehouse(spark, entitlements=ents, app_mappings=maps)
    row = catalog.map_applications(wh).collect()[0]
    assert (row.app_name, row.app_mapping_source) == ("B", "manual")
