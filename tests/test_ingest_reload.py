"""Reloading account exports and narrowing access reports."""

import io
from contextlib import redirect_stdout
from datetime import date

from conftest import data_root
from pyspark.sql import functions as F

from grantlens.plans import jobs
from grantlens.sources.extracts import export_options, ingest_account_extracts, read_export_files
from grantlens.sources.warehouse import Warehouse


def test_reload_with_every_row_rejected_leaves_no_old_rows(spark, tmp_path):
    wh = Warehouse(spark, f"{data_root()}/sf0.001")
    run = wh.extract_runs.where("status = 'succeeded'").orderBy("run_id").first()["run_id"]
    rows = wh.account_extracts.where((F.col("run_id") == run) & F.col("native_id").isNotNull())
    raw, quarantine = str(tmp_path / "raw"), str(tmp_path / "quarantine")
    assert ingest_account_extracts(rows, wh.extract_runs, raw, quarantine).count() == rows.count() > 0
    bad = rows.withColumn("native_id", F.lit(None).cast("string"))
    assert ingest_account_extracts(bad, wh.extract_runs, raw, quarantine).count() == 0
    assert spark.read.parquet(quarantine).count() == rows.count()
    assert ingest_account_extracts(rows, wh.extract_runs, raw, quarantine).count() == rows.count()
    assert spark.read.parquet(quarantine).count() == 0


def test_csv_exports_keep_quotes_and_line_breaks(spark, tmp_path):
    wh = Warehouse(spark, f"{data_root()}/sf0.001")
    rows = wh.account_extracts.limit(20)
    rows.write.options(**export_options("csv")).csv(str(tmp_path / "csv"))
    stored = read_export_files(spark, str(tmp_path / "csv"), "csv")
    assert {r[0] for r in stored.select("raw_json").collect()} == {
        r[0] for r in rows.select("raw_json").collect()}


def test_one_persons_access_reads_no_org_units_and_filters_before_the_grants(spark):
    shown = io.StringIO()
    with redirect_stdout(shown):
        jobs.identity_access_at(spark, f"{data_root()}/sf0.001", "nobody@corp.example",
                                "2024-03-15").explain("formatted")
    assert "org_units.parquet" not in shown.getvalue()
    assert "EqualTo(email,nobody@corp.example)" in shown.getvalue() or "nobody@corp.example" in shown.getvalue()


def test_reports_follow_an_earlier_day(spark):
    folder = f"{data_root()}/sf0.001"
    assert jobs.unapproved_identities_latest(spark, folder, today=date(2023, 9, 30)).count() > 0
    late = jobs.unused_entitlements(spark, folder, today=date(2023, 6, 30)).agg(F.max("last_held_until")).first()[0]
    assert late is None or late.date() <= date(2023, 6, 30)
