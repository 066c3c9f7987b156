"""Mixing sources to target weights by capped water-filling.

A mix takes a given number of words in total. Every source gets a part in proportion to its weight,
but no source is repeated more than ``max_epochs`` times: a source above that is clamped there, and
what it cannot take is shared among the others by weight, until no source is above. The documents of
a source are then all taken as often as its epochs have whole repetitions; the fraction that is left
goes to documents in a seeded random order until the target is met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.grouping import stored
from grantlens.llm.rows import packed, unpacked

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are first counted in so many ranges of their random order.
RANGES = 1 << 16
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text"):
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn, by code point of ``source``, null last.

    The position of a source comes from a sorted table and the row counts of its partitions.
    """
    ordered = stored(sources.orderBy(F.col("source").asc_nulls_last())
                     .withColumn("part", F.spark_partition_id())
                     .withColumn("at", F.monotonically_increasing_id() % (1 << 33)))
    before = (ordered.groupBy("part").count()
              .withColumn("before", F.sum("count").over(Window.orderBy("part")) - F.col("count")))
    position = (F.col("at") + F.col("before")) % len(weights)
    return (ordered.join(before.select("part", "before"), "part")
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (position + 1).cast("int"))
                        .cast("double"))
            .drop("part", "at", "before"))


def filled_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target`` words.

    The targets add up to ``share`` times all sizes, or to ``max_epochs`` times them if that is
    less. Each round clamps the sources that are above their limit at the present level of words per
    weight and shares the rest anew; the driver sees one row of sums a round.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        clamped = limit <= F.col("weight") * F.lit(level)
        held, free = sources.agg(F.sum(F.when(clamped, limit)), F.sum(F.when(~clamped, F.col("weight")))).first()
        if not free:
            break
        following = (total * share - (held or 0.0)) / free
        if following <= level:
            break
        level = following
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes every document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``repetitions``
    for every row of ``docs``. The words taken of a source differ from its target by half a document at
    most. Null sources form one source, null texts have size 0. Rows with the same id, or none, are drawn
    apart. The same input and seed give the same mix.
    """
    hashed = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"))
                   .withColumn("draw", F.struct(hashed.alias("hash"), F.monotonically_increasing_id().alias("row"))))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(filled_targets(stored(cyclic_weights(totals, weights)), share, max_epochs))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (sources.withColumn("whole", F.floor(epochs + 1e-12).cast("int"))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))

    # The range of the random order in which the rest of each source ends, from sums by range.
    place = F.shiftrightunsigned("draw.hash", 64 - (RANGES.bit_length() - 1))
    by_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last_range = (sized.groupBy("source", place.alias("range")).agg(F.sum("size").alias("words"))
                  .withColumn("before", F.coalesce(F.sum("words").over(by_source), F.lit(0)))
                  .join(_renamed(sources.select("source", "rest")), F.col("source").eqNullSafe(F.col("of_source")))
                  .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
                  .select("of_source", "range", "before", "rest"))
    # Within that range, the last document whose middle lies before the end.
    in_order = (Window.partitionBy("source").orderBy("draw")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = (sized.join(last_range, F.col("source").eqNullSafe(F.col("of_source")) & (place == F.col("range")))
           .withColumn("end", F.col("before") + F.sum("size").over(in_order))
           .groupBy("of_source")
           .agg(F.first("range").alias("range"),
                F.max(F.when(F.col("end") - F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("last_draw")))
    plan = _renamed(sources).join(cut.withColumnRenamed("of_source", "cut_source"),
                                  F.col("of_source").eqNullSafe(F.col("cut_source")), "left")
    taken_again = (place < F.col("range")) | ((place == F.col("range")) & (F.col("draw") <= F.col("last_draw")))
    plan = stored(plan)  # a row per source: with few sources it goes to all tasks, and none gets a whole source
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.coalesce(taken_again.cast("int"), F.lit(0))).alias("repetitions")))


def _renamed(sources: DataFrame) -> DataFrame:
    return sources.withColumnRenamed("source", "of_source")


def repeated_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with the columns of ``docs``. Rows count
    one by one, whatever their ids."""
    rows = packed(docs, "source", "text")
    times = (mix_sources(rows, **options).where("repetitions > 0")
             .select(F.col("doc_id").alias("mixed_id"), "repetitions"))
    return (rows.join(times, F.col("doc_id") == F.col("mixed_id"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repetitions"))))
            .select(*unpacked(rows, docs.columns)))
