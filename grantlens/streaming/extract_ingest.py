"""Continuous ingestion of account export files as they land.

A file-source stream with the declared schema feeds ``foreachBatch``, which applies the same checks
as the batch loader. Every micro-batch is written to its own ``batch`` partition with dynamic
partition overwrite, so a batch replayed after a restart (Spark replays the last uncommitted batch
from the checkpoint) replaces its own output instead of adding a copy: rows land exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantlens.sources.extracts import EXTRACT_COLUMNS, check_extracts, export_options
from grantlens.sources.schemas import ACCOUNT_EXTRACTS


def start_extract_ingest(spark: SparkSession, landing_path: str, fmt: str, read_runs: Callable[[], DataFrame],
                         raw_path: str, quarantine_path: str, checkpoint_path: str,
                         files_per_batch: int = 1, available_now: bool = False) -> StreamingQuery:
    """Start the stream. ``read_runs`` reads the run list anew for every micro-batch, so runs that
    are registered later are known. ``available_now`` processes what has landed and stops (for scheduled
    catch-up runs); otherwise it keeps polling the landing folder."""
    reader = (spark.readStream.schema(ACCOUNT_EXTRACTS).options(**export_options(fmt))
              .option("maxFilesPerTrigger", files_per_batch))
    stream = reader.format(fmt).load(landing_path).select(*EXTRACT_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = check_extracts(batch, read_runs()).withColumn("batch", F.lit(batch_id))
        (checked.where(F.col("failed_check").isNull()).drop("failed_check")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(raw_path))
        (checked.where(F.col("failed_check").isNotNull())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(quarantine_path))

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, raw_path: str) -> DataFrame:
    """The accepted rows stored so far."""
    return spark.read.parquet(raw_path).select(
        *[F.col(f.name).cast(f.dataType) for f in ACCOUNT_EXTRACTS.fields])
