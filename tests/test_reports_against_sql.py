"""Every report with reference SQL returns the same multiset of rows as that SQL, on the small
scale tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from grantlens.plans import jobs, report_sql

from conftest import data_root, duck_for, rows_of_duck, rows_of_spark, same_multiset

REPORTS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(report_sql)
    if name.endswith("_SQL") and not name.startswith("_")
)
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(spark, report, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, report)(spark, path)
    sql = getattr(report_sql, report.upper() + "_SQL")
    con = duck_for(path)
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert same_multiset(got, want)
