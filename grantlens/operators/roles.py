"""Role mining: which sets of entitlements do many people hold together?

A candidate is a closed set: nothing can be added to it without losing a holder. Closed sets are found
from the sets that people hold, level by level. Every set found is extended by one entitlement at a time;
what all holders of the extension have in common is the next closed set. An extension counts only if its
closure adds nothing that comes before the added entitlement, so every closed set is reached once and
nothing has to be compared or deduplicated (prefix-preserving closure extension).

Holders are counted on all tasks for a block of sets at a time. Only entitlements that enough people hold
can be in a set, and a person holds few, so the number of those is bounded by the average number of
entitlements a person divided by the share.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.access import access_at
from grantlens.operators.directory import active_identities
from grantlens.session import work_dir
from grantlens.sources.warehouse import Warehouse

#: Sets whose holders are counted together.
SETS_AT_ONCE = 2048


def _holders_with(people: DataFrame, sets: list[list[int]], items: int) -> np.ndarray:
    """For every set (rows), how many people hold it together with each item (columns).

    ``people`` has the distinct ``items`` lists and the number of ``people`` with each. Counts come from
    products of zero-one matrices; each task sends one table of counts."""
    wanted = np.zeros((len(sets), items), np.float32)
    for row, members in zip(wanted, sets):
        row[members] = 1

    def count(batches):
        total = np.zeros((len(wanted), items))
        for batch in batches:
            lists = batch["items"]
            held = np.zeros((len(lists), items), np.float32)
            held[np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = 1
            covers = (held @ wanted.T == wanted.sum(axis=1)).T  # sets x people
            total += (covers * batch["people"].to_numpy()).astype(np.float64) @ held
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(range(len(total)), pa.int32()),
            "counts": pa.array(list(total.astype(np.int64)), pa.list_(pa.int64()))})

    sums = (people.mapInArrow(count, "row int, counts array<bigint>")
            .select("row", F.posexplode("counts").alias("item", "n")).where("n > 0")
            .groupBy("row", "item").agg(F.sum("n").alias("n")).toArrow())
    found = np.zeros((len(sets), items), np.int64)
    found[sums["row"].to_numpy(), sums["item"].to_numpy()] = sums["n"].to_numpy()
    return found


def closed_sets(people: DataFrame, items: int, least: int) -> DataFrame:
    """All closed sets of one item or more that at least ``least`` people hold: (members, holders).

    Sets found are stored block by block. The driver holds extensions still to count; the newest are
    counted first, so that they stay about as many as one block gives times the length of the longest set.
    """
    spark = people.sparkSession
    folder = work_dir(spark, "closed-sets")
    schema = "members array<int>, holders bigint"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/0")
    todo = [([item], item) for item in range(items)]
    block = 0
    while todo:
        block += 1
        now, todo = todo[-SETS_AT_ONCE:], todo[:-SETS_AT_ONCE]
        found = []
        for (members, added), counts in zip(now, _holders_with(people, [m for m, _ in now], items)):
            holders = counts[added]
            if holders < least:
                continue
            closure = np.flatnonzero(counts == holders)
            if set(closure[closure < added]) - set(members):
                continue
            found.append((closure.tolist(), int(holders)))
            more = np.flatnonzero((counts >= least) & (counts < holders))
            todo += [([*found[-1][0], int(item)], int(item)) for item in more[more > added]]
        if found:
            spark.createDataFrame(found, schema).coalesce(1).write.parquet(f"{folder}/{block}")
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def role_candidates(wh: Warehouse, at: datetime, min_share: float = 0.05) -> DataFrame:
    """Sets of two or more entitlements, of any size, that at least ``min_share`` of the active people with
    access hold in full and to which nothing can be added without losing a holder.

    Members are written ``source:entitlement_id`` in byte order.
    """
    spark = wh.spark
    held = (access_at(wh, [at]).join(active_identities(wh, at).select("identity_id").distinct(), "identity_id", "left_semi")
            .select("identity_id", F.concat_ws(":", "entitlement_source", "entitlement_id").alias("name")).distinct())
    folder = work_dir(spark, "held-entitlements")
    held.write.parquet(folder)
    held = spark.read.parquet(folder)
    n = held.agg(F.count_distinct("identity_id")).first()[0]
    least = max(1, int(np.ceil(min_share * n - 1e-9)))
    names = [r[0] for r in held.groupBy("name").count().where(F.col("count") >= least).select("name").collect()]
    names.sort(key=str.encode)
    catalog = spark.createDataFrame(list(enumerate(names)), "item int, name string")
    people = (held.join(F.broadcast(catalog), "name").groupBy("identity_id")
              .agg(F.array_sort(F.collect_list("item")).alias("items"))
              .groupBy("items").agg(F.count(F.lit(1)).alias("people")))
    people.write.parquet(f"{folder}-sets")
    stored = spark.read.parquet(f"{folder}-sets")
    sets = closed_sets(stored, len(names), least).where(F.size("members") > 1)
    labels = F.transform("members", lambda item: F.element_at(F.array(*map(F.lit, names)), item + 1))
    return sets.select(F.array_join(labels, " | ").alias("entitlements"),
                       F.size("members").alias("entitlement_count"), F.col("holders").alias("holder_count"),
                       (F.col("holders") / F.lit(n)).alias("holder_share"))
