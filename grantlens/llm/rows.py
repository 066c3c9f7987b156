"""Telling rows apart where ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.grouping import stored


def ids_repeat(rows: DataFrame, column: str) -> bool:
    """Whether an id is null or occurs more than once."""
    return not rows.groupBy(column).count().where((F.col("count") > 1) | F.col(column).isNull()).isEmpty()


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` as ``doc_id``, the ``used`` columns and ``others``, a struct of all others, so that a step can
    add columns of any name and decide row by row.

    ``doc_id`` is the document's own where every row has one of its own; else all rows are numbered and stored.
    """
    others = F.struct(*[c for c in docs.columns if c not in used]).alias("others")
    rows = docs.select("doc_id", *used, others)
    if not ids_repeat(docs, "doc_id"):
        return rows
    return stored(rows.withColumn("doc_id", F.monotonically_increasing_id()))


def unpacked(rows: DataFrame, columns: list[str]) -> list[Column]:
    """The original ``columns`` of ``packed`` rows."""
    inside = rows.schema["others"].dataType.names
    return [F.col("others")[c].alias(c) if c in inside else F.col(c) for c in columns]
