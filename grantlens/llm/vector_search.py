"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised separately, each to the nearest of a few centroids; the pair of
centroids names the cell that lists the vector. A query walks through the cells by the sum of the
distances of its halves to their centroids, nearest first, with a heap, until the cells hold the wanted
share of all vectors. The entries of those cells are ranked by their exact distance.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.grouping import stored
from grantlens.llm.rows import ids_repeat
from grantlens.llm.vectors import matrix, usable_vectors

#: Centroids for either half.
CENTROIDS = 32
#: Entries and queries that meet in one task.
ENTRIES_AT_ONCE = 32_768
QUERIES_AT_ONCE = 1024


def centroids(points: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """k-means; fewer centroids if there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    found = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(points, found).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by summed distance until they hold ``wanted`` entries.

    ``first`` and ``second`` are the distances of the query's halves to the centroids; ``sizes`` has the
    number of entries by cell (first x second).
    """
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[by_first[0]] + second[by_second[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_first[i]) * len(second) + int(by_second[j])
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
    return cells


def closest(queries: np.ndarray, own_ids: np.ndarray, entries: np.ndarray, ids: np.ndarray,
            allowed: np.ndarray, k: int) -> tuple[list, list, list]:
    """(query positions, ids, exact distances) of up to k allowed entries nearest to each query."""
    rough = np.where(allowed & (ids != own_ids[:, None]), squared_distances(queries, entries), np.inf)
    places, found, scores = [], [], []
    for q, row in enumerate(rough):
        limit = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
        near = np.flatnonzero((row <= limit + 1e-9 * (1 + abs(limit)) if np.isfinite(limit) else True)
                              & np.isfinite(row))
        exact = np.sqrt(((entries[near] - queries[q]) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], exact))[:k]
        places += [q] * len(best)
        found += ids[near][best].tolist()
        scores += exact[best].tolist()
    return places, found, scores


def nearest_neighbours(embeddings: DataFrame, is_query: Column | str, k: int = 10, share: float = 0.65,
                       fitted_on: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors found for each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller id. Repeated rows count once. Candidates are all usable rows but those with the query's own
    id; see ``usable_vectors`` for the others, which are neither found nor queried. ``share`` is the part
    of all vectors whose cells a query visits: lower is faster, higher finds more. Vectors that lie
    without any clusters need more than a half for nine in ten neighbours. The centroids are fitted on
    the ``fitted_on`` rows with the smallest hashes; every row is indexed.
    """
    vectors = usable_vectors(embeddings).where("vec_id is not null").select("vec_id", "embedding")
    vectors = vectors.distinct() if ids_repeat(vectors, "vec_id") else vectors
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fitted_on).toArrow()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sample.num_rows:
        return empty
    points = matrix(sample["embedding"])
    half = (points.shape[1] + 1) // 2
    books = [centroids(points[:, :half], CENTROIDS), centroids(points[:, half:], CENTROIDS)]
    seconds = len(books[1])

    def quantise(batches):
        for batch in batches:
            x = matrix(batch["embedding"])
            a, b = (squared_distances(part, book).argmin(axis=1)
                    for part, book in zip((x[:, :half], x[:, half:]), books))
            yield batch.append_column("cell", pa.array((a * seconds + b).astype(np.int32)))

    entries = stored(vectors.mapInArrow(quantise, "vec_id long, embedding array<float>, cell int"))
    sizes = np.zeros(len(books[0]) * seconds, np.int64)
    for row in entries.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    wanted = max(k + 1, int(np.ceil(share * sizes.sum())))

    # Neighbouring cells share a block of entries; a cell larger than a block is dealt to several.
    starts = np.cumsum(sizes) - sizes
    first_block, last_block = starts // ENTRIES_AT_ONCE, (starts + np.maximum(sizes, 1) - 1) // ENTRIES_AT_ONCE

    def visit(batches):
        for batch in batches:
            x = matrix(batch["embedding"])
            near = [squared_distances(part, book)
                    for part, book in zip((x[:, :half], x[:, half:]), books)]
            cells = [nearest_cells(a, b, sizes, wanted) for a, b in zip(*near)]
            blocks = [np.unique(np.concatenate([np.arange(first_block[c], last_block[c] + 1) for c in own]))
                      for own in cells]
            yield pa.RecordBatch.from_pydict({
                "query_id": batch["vec_id"], "embedding": batch["embedding"],
                "cells": pa.array(cells, pa.list_(pa.int32())),
                "blocks": pa.array(blocks, pa.list_(pa.int64()))})

    queries = vectors.where(is_query).mapInArrow(
        visit, "query_id long, embedding array<float>, cells array<int>, blocks array<long>")
    groups = max(1, -(-vectors.where(is_query).count() // QUERIES_AT_ONCE))
    queries = (queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(groups)))
               .withColumn("block", F.explode("blocks")).drop("blocks"))

    def place(batches):
        for batch in batches:
            cells, ids = batch["cell"].to_numpy(), batch["vec_id"].to_numpy()
            block = first_block[cells] + ids % (last_block[cells] - first_block[cells] + 1)
            yield batch.append_column("block", pa.array(block))

    placed = (entries.mapInArrow(place, "vec_id long, embedding array<float>, cell int, block long")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = ([], [], [])
        if asked.num_rows and held.num_rows:
            cells = held["cell"].to_numpy()
            allowed = np.zeros((asked.num_rows, len(sizes)), bool)
            for row, own in zip(allowed, asked["cells"]):
                row[own.values.to_numpy()] = True
            rows = closest(matrix(asked["embedding"]), asked["query_id"].to_numpy(),
                           matrix(held["embedding"]), held["vec_id"].to_numpy(), allowed[:, cells], k)
        return pa.table({"query_id": asked["query_id"].take(pa.array(rows[0], pa.int64())),
                         "vec_id": pa.array(rows[1], pa.int64()), "score": pa.array(rows[2], pa.float64())})

    found = (queries.groupBy("block", "part").cogroup(placed.groupBy("block", "part"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
