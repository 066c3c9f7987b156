"""Exact Jaccard join of documents on word shingles, with token-combination prefixes.

Every shingle has a place in one order of all shingles, rarest first: its level is the logarithm of
the smallest count that any of its words has in the corpus, ties are ordered by hash. If two sets
reach the threshold, few shingles of one are missing from the other, so a short prefix in that order
must have something in common. Shingles of the rare levels are indexed alone. Those of the frequent
levels, which very many documents share, are indexed in combinations of two neighbours, for which
the prefix is extended: a missing shingle breaks two combinations and an added one breaks one.

With ``s`` shingles and threshold ``t``, ``a`` missing and ``b`` added ones satisfy
``2a + b <= 2 (1 - t) s``. A prefix with ``r`` rare and ``f`` frequent shingles therefore shares a
signature with every partner as soon as ``2r + (f - 1)`` exceeds that bound. No pair is lost.

Sets that share a signature first meet as outlines of fixed size. Every shingle flips one bit of its
set's outline, so two outlines differ in no more bits than the sets differ in shingles: what differs in
too many bits cannot reach the threshold. The pairs left join the sets to groups, and every text goes
to its one group, whose whole shingle sets are compared. Only the links of a spanning forest leave a
task, never all pairs of a group.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.grouping import (
    connected_components,
    id_bitmap,
    in_tasks,
    meetings,
    possibly_among,
    stored,
    streamed_groups,
)
from grantlens.llm.shingles import mixed, sequence_hashes, shingle_sets, text_blocks, word_hashes
from grantlens.llm.word_counts import word_counts

#: Counters for word frequencies; words share a counter by hash, whatever the corpus holds.
WORD_COUNTERS = 1 << 21
#: Shingles whose rarest word occurs at most so often are indexed alone.
RARE_WORD_COUNT = 64
#: Bits of a set's outline, a multiple of 64.
OUTLINE_BITS = 4096
#: Outlines that one task compares with each other.
OUTLINES_AT_ONCE = 4000
#: Shingles of the sets that one task compares with each other; a single larger set is still compared.
SHINGLES_AT_ONCE = 1_000_000


def word_levels(docs: DataFrame) -> np.ndarray:
    """For each counter, four times the binary logarithm of how often its words occur in all texts."""
    return _level(word_counts(docs, WORD_COUNTERS))


def _level(counts: np.ndarray) -> np.ndarray:
    return np.minimum(255, 4 * np.log2(counts + 1.0)).astype(np.uint8)


def ordered_sets(texts: pa.Array, width: int, levels: np.ndarray):
    """The distinct shingles of every text as numbers whose order is the order of the index."""
    for _, data, bounds in text_blocks(texts):
        _, words, first = word_hashes(data, bounds)
        word_level = levels[words % np.uint64(len(levels))].astype(np.uint64)
        shingles = sequence_hashes(words, width)
        level = word_level[:len(shingles)]
        for k in range(1, width):
            level = np.minimum(level, word_level[k:k + len(shingles)])
        shingles = level << np.uint64(56) | shingles >> np.uint64(8)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(shingles[a:b - width + 1])
            else:
                short = sequence_hashes(words[a:b], max(1, b - a)) >> np.uint64(8)
                yield short | word_level[a:b][:1] << np.uint64(56) if b > a else short


def prefix_signatures(ordered: np.ndarray, percent: int, first_frequent: np.uint64) -> np.ndarray:
    """What a set is indexed under: rare shingles of its prefix, combinations of the frequent ones."""
    needed = 2 * (100 - percent) * len(ordered) // 100 + 1
    rare = int(np.searchsorted(ordered, first_frequent))
    if 2 * rare >= needed:
        return ordered[:(needed + 1) // 2]
    frequent = ordered[rare:rare + needed - 2 * rare + 1]
    return np.concatenate([ordered[:rare], sequence_hashes(frequent, 2)])


def outline(shingles: np.ndarray) -> bytes:
    """``OUTLINE_BITS`` bits, each set if an odd number of the shingles falls on it."""
    places = (shingles % np.uint64(OUTLINE_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=OUTLINE_BITS) & 1).astype(bool)).tobytes()


def spanning_forest(count: int, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of ``count`` positions connected by ``near``, which lists those near one."""
    label, forest = np.arange(count), []
    for i in range(count):
        found = near(i)
        found = found[label[found] != label[i]]
        if len(found):
            joined, firsts = np.unique(label[found], return_index=True)
            forest += [(i, int(found[k])) for k in firsts]
            label[np.isin(label, joined)] = label[i]
            if (label == label[0]).all():
                break
    return forest


def possible_forest(outlines: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect at least the sets connected by the threshold, from their outlines alone."""
    def near(i: int) -> np.ndarray:
        differing = np.bitwise_count(outlines ^ outlines[i]).sum(axis=1, dtype=np.int64)
        differing = np.maximum(differing, np.abs(sizes - sizes[i]))
        return np.flatnonzero((100 + percent) * differing <= (100 - percent) * (sizes + sizes[i]))

    return spanning_forest(len(sizes), near)


def linked_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (position, position) that connect all sets connected by the threshold."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if both and 100 * both >= percent * (sizes.sum() - both) else []
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, holders = tokens[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    lengths = np.diff([*starts, len(tokens)])
    run = np.empty(len(tokens), np.int64)
    run[order] = np.repeat(np.arange(len(starts)), lengths)
    ends = np.cumsum(sizes)

    def near(i: int) -> np.ndarray:
        runs = run[ends[i] - sizes[i]:ends[i]]
        runs = runs[lengths[runs] > 1]
        n = lengths[runs]
        at = np.repeat(starts[runs] - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(holders[at], minlength=len(sets))
        return np.flatnonzero((both > 0) & (100 * both >= percent * (sizes + sizes[i] - both)))

    return spanning_forest(len(sets), near)


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles have an intersection of at
    least ``percent`` hundredths of their union; ``component_id`` is the smallest ``doc_id`` reachable
    by links, itself included. Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows come out repeated. A row with a null ``doc_id`` stays alone unless a row with an id
    has the same shingles. Other columns of ``docs`` are not looked at.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be from 70 to 100")
    docs = docs.select("doc_id", "text")
    levels = docs.sparkSession.sparkContext.broadcast(word_levels(docs))
    first_frequent = np.uint64(int(_level(np.array([RARE_WORD_COUNT]))[0]) + 1) << np.uint64(56)

    def index(batches):
        for batch in batches:
            ids, sizes, outlines, signatures = [], [], [], []
            for ordered in ordered_sets(batch["text"], width, levels.value):
                ids.append(int(_identity(ordered & np.uint64(2**56 - 1))) if len(ordered) else None)
                sizes.append(len(ordered))
                outlines.append(outline(ordered))
                signatures.append(prefix_signatures(ordered, percent, first_frequent).view(np.int64))
            ends = np.cumsum([0, *map(len, signatures)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "set_id": pa.array(ids, pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()), "outline": pa.array(outlines, pa.binary()),
                "signatures": pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate([*signatures, np.empty(0, np.int64)])))})

    sets = stored(docs.mapInArrow(
        index, "doc_id long, set_id long, n_shingles long, outline binary, signatures array<long>"))
    first_docs = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"))
    wanted = stored(first_docs.join(_possible_groups(sets, percent), "set_id"))
    place, is_wanted = id_bitmap(wanted.select("first_id"))

    def pack(batches):
        for batch in batches:
            batch = batch.filter(pa.array(is_wanted(batch["place"])))
            yield pa.RecordBatch.from_pydict({
                "first_id": batch["doc_id"],
                "packed": pa.array([zlib.compress((t.as_py() or "").encode(), 3) for t in batch["text"]], pa.binary())})

    def compare(batches):
        for group in streamed_groups(batches, ["possible_group", "block_a", "block_b"]):
            texts = pa.array([zlib.decompress(t).decode() for t in group["packed"].to_pylist()], pa.large_string())
            found = [s >> np.uint64(8) for s in shingle_sets(texts, width)]
            own = [i for i, (s, x) in enumerate(zip(found, group["set_id"].to_pylist()))
                   if len(s) and int(_identity(s)) == x]
            if len(own) < 2:
                continue
            ids = group["first_id"].to_numpy()[own]
            links = linked_forest([found[i] for i in own], percent)
            yield pa.RecordBatch.from_pydict({
                "a": pa.array([ids[i] for i, _ in links], pa.int64()),
                "b": pa.array([ids[j] for _, j in links], pa.int64())})

    texts = docs.withColumn("place", place(F.col("doc_id"))).mapInArrow(pack, "first_id long, packed binary")
    dealt = meetings(wanted, ["possible_group"], "set_id", SHINGLES_AT_ONCE, F.col("n_shingles"))
    links = in_tasks(dealt.join(texts, "first_id"), ["possible_group"]).mapInArrow(compare, "a long, b long")
    components = connected_components(links)
    named = (first_docs.join(components, F.col("first_id") == F.col("node"), "left")
             .select("set_id", F.coalesce("component", "first_id").alias("of_set")))
    return (sets.select("doc_id", "set_id", "n_shingles").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("of_set", "doc_id").alias("component_id")))


def _possible_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``possible_group`` of the sets that share a signature with one of a similar outline."""
    postings = sets.select("set_id", F.explode("signatures").alias("signature"))
    shared = stored(postings.groupBy("signature").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
                    .where("leader != last").drop("last"))
    is_shared = possibly_among(shared.select("signature"))
    met = stored(postings.where(is_shared(F.col("signature"))).join(shared, "signature")
                 .where("set_id != leader").select("leader", "set_id").distinct())
    members = met.union(met.select("leader", "leader").distinct())
    outlines = sets.where("set_id is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("outline").alias("outline"))

    def compare(batches):
        for group in streamed_groups(batches, ["leader", "block_a", "block_b"]):
            ids = group["set_id"].to_numpy()
            bits = np.frombuffer(b"".join(group["outline"].to_pylist()), np.uint64).reshape(len(ids), -1)
            links = possible_forest(bits, group["n_shingles"].to_numpy(), percent)
            yield pa.RecordBatch.from_pydict({
                "a": pa.array([ids[i] for i, _ in links], pa.int64()),
                "b": pa.array([ids[j] for _, j in links], pa.int64())})

    dealt = meetings(members, ["leader"], "set_id", OUTLINES_AT_ONCE).join(outlines, "set_id")
    links = in_tasks(dealt, ["leader"]).mapInArrow(compare, "a long, b long")
    return connected_components(links).select(
        F.col("node").alias("set_id"), F.col("component").alias("possible_group"))


def _identity(shingles: np.ndarray) -> np.int64:
    """One number for a set, whatever the order of its members."""
    return np.array(mixed(shingles).sum(dtype=np.uint64)).view(np.int64)[()]
