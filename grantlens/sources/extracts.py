"""Loading raw account export files.

Exports arrive as CSV, JSON lines or Parquet files. They are read with the declared schema (never
inferred), each row is checked against the run it claims to belong to, accepted rows are written to
the raw table partitioned by source and run, and rejected rows go to a quarantine with the first
check they failed. Writing with dynamic partition overwrite makes a reload of a run replace that
run's partitions instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.sources.schemas import ACCOUNT_EXTRACTS

EXTRACT_COLUMNS = [f.name for f in ACCOUNT_EXTRACTS.fields]

# Checks in the order they are applied: (name, condition a row must meet).
REQUIRED = ["native_id", "username", "source", "observed_at"]


def export_options(fmt: str) -> dict[str, str]:
    """Reader options of an export format, the same for batch and stream."""
    return {"header": "true", "multiLine": "true", "escape": "\""} if fmt == "csv" else {}


def read_export_files(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Export files under ``path`` in ``fmt`` (``csv`` with a header, ``json`` lines or
    ``parquet``), read with the declared extract schema."""
    reader = spark.read.schema(ACCOUNT_EXTRACTS).options(**export_options(fmt))
    return reader.format(fmt).load(path).select(*EXTRACT_COLUMNS)


def check_extracts(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds ``failed_check``: NULL for an accepted row, else the first failed check."""
    run_info = runs.select("run_id", F.col("source").alias("_run_source"),
                           F.col("status").alias("_run_status"))
    rows = extracts.join(run_info, "run_id", "left")
    check = F.lit(None).cast("string")
    for column in reversed(REQUIRED):
        check = F.when(F.col(column).isNull(), F.lit(f"missing_{column}")).otherwise(check)
    check = (F.when(F.col("_run_source").isNull() & F.col("_run_status").isNull(), F.lit("unknown_run"))
             .otherwise(check))
    rows = rows.withColumn("failed_check", check)
    rows = rows.withColumn("failed_check", F.coalesce(
        "failed_check",
        F.when(~F.col("source").eqNullSafe(F.col("_run_source")), F.lit("source_mismatch")),
        F.when(~F.col("_run_status").eqNullSafe(F.lit("succeeded")), F.lit("run_not_succeeded"))))
    return rows.select(*EXTRACT_COLUMNS, "failed_check")


def ingest_account_extracts(extracts: DataFrame, runs: DataFrame, raw_path: str,
                            quarantine_path: str) -> DataFrame:
    """Validate ``extracts`` and write accepted rows to ``raw_path`` (partitioned by source and
    run; a reloaded run replaces its partitions) and rejected rows with their failed check to
    ``quarantine_path``. Returns the accepted rows as stored."""
    checked = check_extracts(extracts, runs).cache()
    accepted = checked.where(F.col("failed_check").isNull()).drop("failed_check")
    rejected = checked.where(F.col("failed_check").isNotNull())
    (accepted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "run_id").parquet(raw_path))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(quarantine_path))
    _empty_partitions(checked, runs, accepted, raw_path, ["source", "run_id"])
    _empty_partitions(checked, runs, rejected, quarantine_path, ["run_id"])
    checked.unpersist()
    return read_raw_extracts(extracts.sparkSession, raw_path)


def _empty_partitions(checked: DataFrame, runs: DataFrame, written: DataFrame, path: str,
                      keys: list[str]) -> None:
    """Replaces what an earlier load of the loaded runs left where this one wrote no rows."""
    loaded = runs.join(checked.select("run_id").distinct(), "run_id", "left_semi").select(keys)
    nothing = written.drop(*keys).limit(0)
    for row in loaded.join(written.select(keys).distinct(), keys, "left_anti").distinct().collect():
        folder = "/".join(f"{key}={row[key]}" for key in keys)
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")


def read_raw_extracts(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table; ``source`` and ``run_id`` come back from the partition folders."""
    return spark.read.parquet(raw_path).select(
        *[F.col(f.name).cast(f.dataType) for f in ACCOUNT_EXTRACTS.fields])
