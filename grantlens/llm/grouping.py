"""Work on groups whose members must meet each other, when some groups are far too large for a task.

``meetings`` deals the members of every group to tasks so that each pair of members meets at least
once and no task gets more than a fixed number; ``streamed_groups`` hands a task its groups one by
one; ``connected_components`` joins the links that the tasks find; ``summed_arrays`` adds up numpy
tables that the tasks fill.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def meetings(members: DataFrame, keys: list[str], member: str, at_once: int,
             weight: Column | None = None) -> DataFrame:
    """``members`` with ``block_a`` <= ``block_b``, one row for every task that a member goes to.

    A group of at most ``at_once`` rows, or of so much ``weight`` in all, is one block. A larger one is dealt into several blocks by
    the hash of ``member``, and every two of its blocks meet in one task of their own; ``block``
    is the row's own. Two members of one block meet in several tasks, of which one has
    ``block_a = block_b``. ``in_tasks`` then brings the rows of each task together; wide columns are best
    joined in between.
    """
    total = F.sum(F.lit(1) if weight is None else weight).alias("total")
    enough = F.least(F.ceil(F.col("total") * 2 / at_once), F.col("members")).cast("int")
    large = (members.groupBy(*keys).agg(total, F.count("*").alias("members")).where(F.col("total") > at_once)
             .select(*keys, enough.alias("blocks")))
    blocks = F.coalesce(F.col("blocks"), F.lit(1))
    return (members.join(large, keys, "left")
            .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("block_a", F.least("block", "other"))
            .withColumn("block_b", F.greatest("block", "other"))
            .drop("blocks", "other"))


def in_tasks(dealt: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``meetings`` partitioned and sorted by keys and blocks."""
    cells = [*keys, "block_a", "block_b"]
    return dealt.repartition(*cells).sortWithinPartitions(*cells)


def id_bitmap(ids: DataFrame, most_bits: int = 1 << 28, spread: Callable[[Column], Column] = F.xxhash64) -> tuple[
        Callable[[Column], Column], Callable[[pa.Array], np.ndarray]]:
    """A hash of ids, and a test of such hashes that holds for every id in the one column of ``ids`` and
    for few others.

    Filtering a wide table with it before a join keeps rows without a partner out of the shuffle. The test
    is a bitmap of hashes with 16 to 32 bits an id, but at most ``most_bits`` (32 MB), which bounds what is
    broadcast; with very many ids it lets more rows pass, and the join that follows still decides.
    Ids that are digests need no other hash: ``spread`` can leave them as they are, and the test then takes
    the digests themselves.
    """
    bits = 1 << min(most_bits.bit_length() - 1, max(15, (16 * ids.count()).bit_length()))

    def place(column: Column) -> Column:
        return F.pmod(spread(column), F.lit(bits))

    places = ids.select((place(F.col(ids.columns[0])) + 1).alias("place"))  # bitmaps count from 1
    maps = places.groupBy(F.bitmap_bucket_number("place").alias("slot")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros((max(1, bits // 32768), 4096), np.uint8)
    for row in maps.collect():
        table[row["slot"] - 1] = np.frombuffer(row["bits"], np.uint8)
    held = ids.sparkSession.sparkContext.broadcast(table.ravel())

    def among(places: pa.Array) -> np.ndarray:
        at = places.to_numpy() & (bits - 1)
        return (held.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    return place, among


def possibly_among(ids: DataFrame) -> Callable[[Column], Column]:
    """The test of ``id_bitmap`` as a condition on a column of ids."""
    place, among = id_bitmap(ids)

    @F.arrow_udf("boolean")
    def tested(places: pa.Array) -> pa.Array:
        return pa.array(among(places))

    return lambda column: tested(place(column))


def streamed_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of sorted batches, each as one table; keys are integers."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(values)]):
            if held and tuple(values[a]) != current:
                yield pa.Table.from_batches(held)
                held = []
            current = tuple(values[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every node of the edges (``a``, ``b``); the smallest node names
    a component.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Each step is an aggregation joined back to the
    edges, so a node with very many neighbours is split like any skewed join key.
    """
    def towards_smallest(pairs: DataFrame) -> DataFrame:
        return pairs.where("a > b").distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()

    links = stored(towards_smallest(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        up = towards_smallest(both.join(least, "a").where("b > a")
                              .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(towards_smallest(
            up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least)))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def summed_arrays(rows: DataFrame, dtype: str, lanes: int = 32) -> dict[int, np.ndarray]:
    """Sums the arrays in ``values`` (binary) by ``slot`` (int) and brings the sums to the driver.

    Meant for tables of fixed size that every task fills once: the driver gets one array a slot,
    however many tasks there are. The sums are built in two steps of a tree.
    """
    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, values in zip(batch["slot"].to_pylist(), batch["values"]):
                values = np.frombuffer(values.as_buffer(), dtype)
                sums[slot] = sums[slot] + values if slot in sums else values.copy()
        yield pa.RecordBatch.from_pydict({
            "slot": pa.array(list(sums), pa.int32()),
            "values": pa.array([v.tobytes() for v in sums.values()], pa.binary())})

    schema = "slot int, values binary"
    partial = (rows.withColumn("lane", F.spark_partition_id() % lanes)
               .repartition("slot", "lane").select("slot", "values").mapInArrow(add, schema))
    total = partial.repartition("slot").mapInArrow(add, schema)
    return {row["slot"]: np.frombuffer(row["values"], dtype) for row in total.collect()}
