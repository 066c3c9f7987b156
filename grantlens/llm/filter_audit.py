"""Audit of how text filters interact: what each would remove in every order of applying them.

Each document has a mask of the filters that it fails. Four of them look at the text alone. The fifth fails
a text that a document with a smaller id has too, so the answer can change while documents still arrive.
Files are therefore read as a stream of micro-batches. State keyed by the text remembers the smallest id
and the masks counted for it; when a smaller id arrives, those counts are taken back and added again with
the fifth filter failed. The counts per part and mask are all that the results need.

Within a batch, copies of a text meet before the shuffle, and only those with the smallest id go on to the
state, so a text that very many documents share does not gather in one task. Some hundred texts whose
digests agree in a hash share one row of the state, as calling Python for every single text would cost far
more than the work itself. State lives in Spark's state store; for very large corpora choose its RocksDB
provider in the session.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from grantlens.session import work_dir

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SPACE = r"[\x20\x09-\x0D]+"
COUNTED = "part string, mask int, n long"
DIGEST_BYTES = 32
#: Texts that share a row of the state, on average.
TEXTS_A_STATE = 400
#: Places of the two labels in a mask, behind the filters.
GOOD, TOXIC = 1 << 5, 1 << 6


def text_mask(text: Column) -> Column:
    """The filters that a text fails by itself: A, under 50 words; B, under 65 distinct words in a hundred;
    C, over 5 capitals A-Z in a hundred characters; D, any of ``#$%&*|``."""
    words = F.array_remove(F.split(text, SPACE, -1), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failed = [F.size(words) < 50,
              100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
              100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
              text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def combined_copies(batches):
    """Rows of one text in a batch become few: those with its smallest id, equal ones counted, under the
    text's digest; and counts of all others, which are copies whatever comes later, under no digest."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        least = rows.group_by("digest").aggregate([("doc_id", "min")])
        rows = rows.join(least, "digest")
        later = pc.fill_null(pc.greater(rows["doc_id"], rows["doc_id_min"]), False)
        settled = pc.or_(later, pc.is_null(rows["doc_id"]))
        mask = pc.add(rows["mask"], pc.multiply(pc.cast(later, pa.int32()), pa.scalar(COPY, pa.int32())))
        rows = pa.table({
            "digest": pc.if_else(settled, pa.scalar(b""), rows["digest"]),
            "doc_id": pc.if_else(settled, pa.scalar(0, pa.int64()), rows["doc_id"]),
            "part": rows["part"], "mask": mask, "n": pa.repeat(1, len(rows))})
        counted = rows.group_by(["digest", "doc_id", "part", "mask"]).aggregate([("n", "sum")])
        yield from counted.rename_columns(["digest", "doc_id", "part", "mask", "n"]).combine_chunks().to_batches()


def update_smallest(key, frames, state: GroupState):
    """Counts that change when documents arrive. The state has the rows with the smallest id of each text."""
    rows = pd.concat(frames).assign(held=False)
    if key[0] >= 0:
        if state.exists:
            digests, *columns = state.get
            held = pd.DataFrame(dict(zip(["doc_id", "part", "mask", "n"], columns)), dtype=object)
            held["digest"] = [digests[i:i + DIGEST_BYTES] for i in range(0, len(digests), DIGEST_BYTES)]
            rows = pd.concat([held.astype({"doc_id": "int64", "mask": "int64", "n": "int64"}).assign(held=True), rows])
        smallest = rows["doc_id"] == rows.groupby("digest")["doc_id"].transform("min")
        kept = rows[smallest]
        state.update((b"".join(kept["digest"]), *(kept[c].tolist() for c in ("doc_id", "part", "mask", "n"))))
        copies = rows[~smallest]
        taken_back = copies[copies["held"]]
        rows = pd.concat([kept[~kept["held"]], copies.assign(mask=copies["mask"] + COPY),
                          taken_back.assign(n=-taken_back["n"])])
    yield rows.groupby(["part", "mask"], as_index=False)["n"].sum()


def count_masks(spark: SparkSession, documents: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """(part, mask, n) of all documents stored as Parquet files under ``documents``.

    The files are read in about ``batches`` micro-batches. A mask holds the failed filters and the labels.
    A run stores its state, progress and counts in the shared checkpoint folder; a micro-batch that is
    repeated after a failure replaces its own counts.
    """
    stored = spark.read.parquet(documents)
    files = max(1, -(-len(stored.inputFiles()) // batches))
    folder = work_dir(spark, "filter-audit")
    pattern = f"{documents[:-1]}[{documents[-1]}]"  # a stream takes a single file by a pattern only
    graded = labels.where("doc_id is not null").groupBy("doc_id").agg(
        (F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0))
         + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("grades"))
    text = F.coalesce("text", F.lit(""))
    masked = (spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", files).parquet(pattern)
              .select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_mask(text).alias("mask"),
                      F.unhex(F.sha2(text, 256)).alias("digest"))
              .join(graded, "doc_id", "left")
              .select("digest", "doc_id", "part", (F.col("mask") + F.coalesce("grades", F.lit(0))).alias("mask")))
    states = 1 + stored.count() // TEXTS_A_STATE
    settled = -1 - F.pmod(F.xxhash64("part", "mask"), F.lit(1 + states // 50))
    changes = (masked.mapInArrow(combined_copies, f"digest binary, doc_id long, {COUNTED}")
               .withColumn("texts", F.when(F.length("digest") == 0, settled)
                           .otherwise(F.pmod(F.xxhash64("digest"), F.lit(states))))
               .groupBy("texts")
               .applyInPandasWithState(update_smallest, COUNTED, "digests binary, ids array<long>, parts array<string>, "
                                       "masks array<long>, counts array<long>", "append", GroupStateTimeout.NoTimeout))

    def keep(rows: DataFrame, batch: int) -> None:
        (rows.groupBy("part", "mask").agg(F.sum("n").alias("n"))
         .write.mode("overwrite").parquet(f"{folder}/counts/batch={batch}"))

    (changes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    spark.createDataFrame([], COUNTED).write.mode("overwrite").parquet(f"{folder}/counts/batch=-1")
    counts = spark.read.schema(COUNTED).parquet(f"{folder}/counts")
    return counts.groupBy("part", "mask").agg(F.sum("n").alias("n")).where("n != 0")


def _orders() -> dict[tuple[int, int], list[str]]:
    """The orders of all filters in which a filter (its bit) comes right after a set of others."""
    found: dict[tuple[int, int], list[str]] = {}
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for letter in order:
            bit = 1 << FILTERS.index(letter)
            found.setdefault((bit, before), []).append(order)
            before |= bit
    return found


def filter_interactions(counts: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed, failing but already removed, failing
    this filter only, good and toxic ones removed, and the filter's removals summed over all orders.

    What a step removes depends only on which filters came before it, not on their order, so 80 cases a
    part are counted and then listed under the orders that they belong to.
    """
    orders = _orders()
    cases = ", ".join(f"struct({bit} AS bit, {before} AS before)" for bit, before in orders)
    listed = ", ".join(f"{bit * 32 + before}, array({', '.join(map(repr, names))})"
                       for (bit, before), names in orders.items())
    fails, gone = F.expr("mask & bit != 0"), F.expr("mask & before != 0")

    def total(condition: Column, weight: Column | None = None) -> Column:
        value = F.col("n") if weight is None else F.col("n") * weight
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    share = F.expr(f"cast(120 / bit_count(mask & 31) as long)")
    return (counts.select("part", "mask", "n", F.expr(f"inline(array({cases}))"))
            .groupBy("part", "bit", "before")
            .agg(total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
                 total(fails & gone).alias("redundant"), total(F.expr("mask & 31 = bit")).alias("unique_fails"),
                 total(fails & ~gone & F.expr(f"mask & {GOOD} != 0")).alias("good_lost"),
                 total(fails & ~gone & F.expr(f"mask & {TOXIC} != 0")).alias("toxic_lost"),
                 total(fails, share).alias("shapley"))
            .select("part", F.explode(F.expr(f"element_at(map({listed}), bit * 32 + before)")).alias("filter_order"),
                    F.expr("cast(bit_count(before) + 1 as int)").alias("step"), "kept", "removed", "redundant",
                    "unique_fails", "good_lost", "toxic_lost", "shapley"))


def audit_filters(spark: SparkSession, documents: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """``filter_interactions`` of all documents stored under ``documents``; a part is a source.

    Null texts and sources count as empty. Repeated rows count each time and are no copies of each other;
    a document without an id is never a copy and makes none. Of several labels of a document any counts. An
    empty table gives no rows, and further columns do not matter.
    """
    return filter_interactions(count_masks(spark, documents, labels, batches))
