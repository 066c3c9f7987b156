"""Prepares a corpus for training: filter, deduplicate, mix and tokenise its documents.

``run(spark, folder)`` applies the stages to ``documents.parquet`` in a folder. Each stage's result is
written to the shared checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import byte_bpe, jobs, mixing, quality
from grantlens.llm.chunk_dedup import without_repeated_passages
from grantlens.llm.grouping import possibly_among, stored
from grantlens.llm.jaccard_join import similar_documents
from grantlens.llm.rows import packed, unpacked
from grantlens.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and blank texts are not."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_of(docs, model)["keep"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of documents that share most five-word shingles, the one with the smallest id.

    Where ids repeat or are missing, one row of each group stays all the same."""
    rows = packed(docs, "text")
    others = stored(similar_documents(rows.select("doc_id", "text"), percent=80, width=5)
                    .where("component_id != doc_id").select(F.col("doc_id").alias("dropped_id")))
    maybe_dropped = possibly_among(others)(F.col("doc_id"))
    kept = rows.where(~maybe_dropped).union(
        rows.where(maybe_dropped).join(others, F.col("doc_id") == F.col("dropped_id"), "left_anti"))
    return kept.select(*unpacked(rows, docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go. Rows count
    one by one, whatever their ids."""
    rows = packed(docs, "text")
    done = without_repeated_passages(rows)
    emptied = (F.col("removed_words") > 0) & (F.col("removed_words") == F.col("n_words"))
    left = done.where(~emptied).select(*unpacked(rows, docs.columns))
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their weights; a null source is one too."""
    return mixing.repeated_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as token ids, with the digests that prove the round trip; a null text has none."""
    encoded = byte_bpe.with_token_digests(docs.select("doc_id", "source", "lang", "text"), jobs.vocabulary())
    return encoded.select("doc_id", "source", "lang", "ids", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
