"""Streaming views of the grant feed.

* Daily grant starts: rows are counted per start day and source when they arrive within seven days
  after their start day ends (``recorded_at`` before midnight of the eighth day), else counted as
  dropped. The rule depends only on each row's own timestamps, so the result does not depend on
  arrival order or batch boundaries. State is one small row per (day, source).
* Open grant state: per (account, source, entitlement), the grants in force at an instant, kept as
  a streaming aggregation over de-duplicated intervals; results are written per micro-batch as
  upserts, and the current table is the newest row per key.

Both keep their state in the checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantlens.functions.temporal import ts, valid_at
from grantlens.sources.schemas import GRANT_HISTORY

OPEN_KEY = ["account_id", "entitlement_source", "entitlement_id"]


def grant_stream(spark: SparkSession, landing_path: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(GRANT_HISTORY).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_path))


def daily_grant_starts(grants: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per (start_date, entitlement_source): rows arriving in time and rows dropped as late."""
    start = F.to_date("valid_from")
    deadline = F.date_add(start, late_after_days + 1).cast("timestamp_ntz")
    on_time = F.col("recorded_at") < deadline
    return (grants.select(start.alias("start_date"), "entitlement_source", on_time.alias("_on_time"))
            .groupBy("start_date", "entitlement_source")
            .agg(F.sum(F.col("_on_time").cast("long")).alias("grant_starts"),
                 F.sum((~F.col("_on_time")).cast("long")).alias("late_dropped")))


def start_daily_grant_starts(spark: SparkSession, landing_path: str, result_path: str,
                             checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the daily counts; each micro-batch writes the changed groups to their own
    ``batch`` partition (a replayed batch overwrites itself), and readers take the newest row per
    group."""
    counts = daily_grant_starts(grant_stream(spark, landing_path))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(result_path))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def open_grant_updates(grants: DataFrame, at: datetime) -> DataFrame:
    """Streaming aggregation of the grants in force at ``at``: earliest start and the number of
    distinct intervals (repeats count once) per account and entitlement."""
    live = grants.where(valid_at(ts(at))).select(*OPEN_KEY, "valid_from", "valid_to")
    distinct = live.dropDuplicates([*OPEN_KEY, "valid_from", "valid_to"])
    return (distinct.groupBy(*OPEN_KEY)
            .agg(F.min("valid_from").alias("open_since"), F.count(F.lit(1)).alias("interval_count")))


def start_open_grant_state(spark: SparkSession, landing_path: str, at: datetime,
                           result_path: str, checkpoint_path: str,
                           available_now: bool = True) -> StreamingQuery:
    updates = open_grant_updates(grant_stream(spark, landing_path), at)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(result_path))

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def newest_per_key(spark: SparkSession, result_path: str, key: list[str]) -> DataFrame:
    """The current table from per-batch upserts: the row of the highest batch for each key."""
    rows = spark.read.parquet(result_path)
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")
