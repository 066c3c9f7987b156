"""Account history from full extracts: hand-written runs, and a late run merged incrementally
equals a full rebuild."""

import os

from pyspark.sql import functions as F
from grantlens.sources import extracts as extract_files
from grantlens.sources.warehouse import Warehouse

from conftest import data_root
from frames import T


def _run(run_id, source, at, status="succeeded"):
    return dict(run_id=run_id, source=source, entity="accounts", started_at=T(at),
                finished_at=T(at), status=status)


def _row(record_id, run_id, at, native, status="active", email="u@x", last=None):
    return dict(record_id=record_id, run_id=run_id, source="ad", observed_at=T(at), loaded_at=T(at),
                native_id=native, username=(native or "ad:nobody").split(":")[1], email=email, owner_hint=None,
                status=status, created_at=T("2020-01-01 00:00:00"),
                last_login_at=T(last) if last else None, raw_json="{}")


def test_ingest_round_trip_and_reload(spark, tmp_path):
    wh = Warehouse(spark, os.path.join(data_root(), "sf0.001"))
    landing = str(tmp_path / "landing")
    wh.account_extracts.write.parquet(landing)
    files = extract_files.read_export_files(spark, landing, "parquet")
    out = str(tmp_path / "out")
    first = extract_files.ingest_account_extracts(files, wh.extract_runs, f"{out}/raw", f"{out}/q")
    n = first.count()
    again = extract_files.ingest_account_extracts(files, wh.extract_runs, f"{out}/raw", f"{out}/q")
    assert again.count() == n
    runs = wh.extract_runs.where(F.col("status") == "succeeded").select("run_id", "source")
    want = (wh.account_extracts.join(runs, ["run_id", "source"], "left_semi")
            .where(F.col("native_id").isNotNull() & F.col("username").isNotNull()
                   & F.col("observed_at").isNotNull())
            .select(*wh.account_extracts.columns))
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    quarantined = spark.read.parquet(f"{out}/q")
    assert quarantined.count() + n == wh.account_extracts.count()
    assert quarantined.where(F.col("failed_check").isNull()).count() == 0
