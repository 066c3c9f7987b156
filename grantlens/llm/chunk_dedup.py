"""Removal of passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the last 16 bytes of the text; where it falls below a limit, the next word
begins a new chunk. Borders therefore depend on nearby text only, and an insertion shifts none
but its own. The sequence of words from each border on tells where documents may agree. There, every
run of as many words as a passage needs is compared as a whole: the document with the smallest id that
has the run keeps it, and the others lose it. Phrases found in several other documents are no passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.grouping import id_bitmap, stored
from grantlens.llm.shingles import SPACE, _powers_up_to, mixed, text_blocks, word_hashes

#: Mean number of words in a chunk.
CHUNK_WORDS = 5
WINDOW = 16
#: So many words are at least as long as the window.
WINDOW_WORDS = WINDOW // 2

_GEAR = np.random.default_rng(19).integers(0, 2**32, 256, np.uint32)
_GEAR[65:91] = _GEAR[97:123]
_GEAR[SPACE] = _GEAR[32]
#: Stands for a missing id, so that such documents own nothing that others have.
LAST_ID = 2**63 - 1


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At every byte, the sum of the last 16 gear values, each shifted by its distance."""
    rolled = _GEAR[data]
    step = 1
    while step < WINDOW:
        shifted = rolled[:-step] << np.uint32(step)
        rolled = rolled.copy()
        rolled[step:] += shifted
        step *= 2
    return rolled


def chunk_borders(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, first: np.ndarray,
                  most_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words begin a chunk, and which of them do so because their hash is below the limit.

    Where ``most_words`` words in a row are above the limit, the one with the smallest hash begins a chunk.
    """
    hashes = gear_hashes(data)[starts - 1]
    text_start = np.repeat(bounds[:-1], np.diff(first))
    low = (hashes < 2**32 // CHUNK_WORDS) & (starts - text_start >= WINDOW)
    begins = low.copy()
    begins[first[:-1][np.diff(first) > 0]] = True
    at = np.append(np.flatnonzero(begins), len(starts))
    for i in np.flatnonzero(np.diff(at) > most_words):
        rows = np.lib.stride_tricks.sliding_window_view(hashes[at[i] + 1:at[i + 1]], most_words)
        begins[at[i] + 1 + np.arange(len(rows)) + rows.argmin(axis=1)] = True
    return begins, low


def run_digests(words: np.ndarray, width: int) -> np.ndarray:
    """A digest of every ``width`` consecutive words."""
    count = max(0, len(words) - width + 1)
    powers, inverse = _powers_up_to(len(words))
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:len(words)], dtype=np.uint64))
    return mixed((sums[width:width + count] - sums[:count]) * inverse[:count]).view(np.int64)


def whole_runs(first: np.ndarray, width: int) -> np.ndarray:
    """Which words have ``width`` words from them on in their own text."""
    return np.arange(first[-1]) + width <= np.repeat(first[1:], np.diff(first))


def once_a_text(digests: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Indexes of the digests without those that their text had before."""
    return np.unique(mixed(digests.view(np.uint64) + mixed(text.astype(np.uint64) + np.uint64(1))),
                     return_index=True)[1]


def covered_words(digests: np.ndarray, known: np.ndarray | None, n_words: int, width: int) -> np.ndarray:
    """Which words of a text are in a run that is ``known`` or stood, without overlap, earlier in it."""
    _, earliest, same = np.unique(digests, return_index=True, return_inverse=True)
    again = np.arange(len(digests)) - earliest[same] >= width
    if known is not None:
        again |= np.isin(digests, known)
    steps = np.zeros(n_words + 1, np.int64)
    steps[:len(again)] += again
    steps[width:width + len(again)] -= again
    return np.cumsum(steps[:-1]) > 0


def without_repeated_passages(docs: DataFrame, passage_words: int = 50) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``, and three columns more.

    ``repeats`` has what was cut, as structs of the first byte and the number of bytes in the original
    text; ``removed_words`` counts the words in it and ``n_words`` those of the original. A passage is
    ``passage_words`` words or more, at least 10, that one other document has in the same order, or that
    stood earlier in the same document; it is cut to the word. The document with the smallest id keeps it.
    Texts without such passages, among them null, empty and short ones, come back as they are. Rows with
    one ``doc_id`` count as one document; rows without an id keep only what no document with an id has.
    """
    own_id = F.coalesce(docs["doc_id"], F.lit(LAST_ID))
    # A passage has a border after the words that fill the window, and so many words from there on.
    seed_words = (passage_words - WINDOW_WORDS) // 2

    def seeds_of(data, bounds):
        starts, words, first = word_hashes(data, bounds)
        if len(words) < passage_words:
            return None
        begins, low = chunk_borders(data, bounds, starts, first, seed_words)
        at = np.flatnonzero(begins & whole_runs(first, seed_words))
        return words, first, low, at, run_digests(words, seed_words)[at]

    def seed_rows(batches):
        for batch in batches:
            for _, data, bounds in text_blocks(batch["text"]):
                found = seeds_of(data, bounds)
                if found:
                    _, first, _, at, seeds = found
                    once = once_a_text(seeds, np.searchsorted(first, at, "right"))
                    yield pa.RecordBatch.from_pydict({"seed": pa.array(seeds[once])})

    shared = stored(docs.select("text").mapInArrow(seed_rows, "seed long")
                    .groupBy("seed").count().where("count > 1").select("seed"))
    _, among = id_bitmap(shared, spread=lambda seed: seed)

    def run_rows(batches):
        for batch in batches:
            ids = batch["own_id"].to_numpy()
            for first_text, data, bounds in text_blocks(batch["text"]):
                found = seeds_of(data, bounds)
                if not found:
                    continue
                words, first, low, at, seeds = found
                known = np.zeros(len(words), bool)
                known[at] = among(pa.array(seeds))
                n_known, n_alone = (np.append(0, np.cumsum(x)) for x in (known, low & ~known))
                runs = np.flatnonzero(whole_runs(first, passage_words))
                a, b = runs + WINDOW_WORDS, runs + passage_words - seed_words + 1
                runs = runs[(n_known[b] > n_known[a]) & (n_alone[b] == n_alone[a])]
                digests, text = run_digests(words, passage_words)[runs], np.searchsorted(first, runs, "right") - 1
                once = once_a_text(digests, text)
                yield pa.RecordBatch.from_pydict({
                    "digest": pa.array(digests[once]), "own_id": pa.array(ids[first_text + text[once]])})

    runs = docs.select(own_id.alias("own_id"), "text").mapInArrow(run_rows, "digest long, own_id long")
    owners = (runs.groupBy("digest").agg(F.min("own_id").alias("owner"), F.max("own_id").alias("last"))
              .where("owner != last").select("digest", "owner"))
    elsewhere = (runs.join(owners, "digest").where("own_id != owner")
                 .groupBy(F.col("own_id").alias("repeating_id"))
                 .agg(F.collect_set("digest").alias("repeated_digests")))

    @F.arrow_udf("text string, repeats array<struct<first_byte:long,n_bytes:long>>, "
                 "removed_words long, n_words long")
    def cut(texts: pa.Array, digests: pa.Array) -> pa.Array:
        kept, spans, removed, total = [], [], [], []
        for first_text, data, bounds in text_blocks(texts):
            starts, words, first = word_hashes(data, bounds)
            found = run_digests(words, passage_words)
            for i in range(len(bounds) - 1):
                a, b = first[i], first[i + 1]
                known = digests[first_text + i]
                gone = np.zeros(b - a, bool)
                if b - a >= passage_words:
                    gone = covered_words(found[a:b - passage_words + 1],
                                         known.values.to_numpy() if known.is_valid else None, b - a, passage_words)
                borders = np.append(starts[a:b], bounds[i + 1])
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                cuts = borders[edges].reshape(-1, 2).tolist()
                parts, last = [], bounds[i]
                for x, y in cuts:
                    parts.append(data[last:x].tobytes())
                    last = y
                parts.append(data[last:bounds[i + 1]].tobytes())
                valid = texts[first_text + i].is_valid
                kept.append(b"".join(parts).decode() if valid else None)
                spans.append([{"first_byte": x - int(bounds[i]), "n_bytes": y - x} for x, y in cuts])
                removed.append(int(gone.sum()))
                total.append(int(b - a))
        span = pa.struct([("first_byte", pa.int64()), ("n_bytes", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(spans, pa.list_(span)),
             pa.array(removed, pa.int64()), pa.array(total, pa.int64())],
            ["text", "repeats", "removed_words", "n_words"])

    cut = cut.asNondeterministic()  # else a filter on the result would cut every text once more
    joined = docs.join(elsewhere, own_id == F.col("repeating_id"), "left")
    done = joined.select(*[docs[c] for c in docs.columns if c != "text"],
                         cut(docs["text"], F.col("repeated_digests")).alias("cut_text"))
    return done.select(*[F.col(f"cut_text.{c}") if c == "text" else done[c] for c in docs.columns],
                       "cut_text.repeats", "cut_text.removed_words", "cut_text.n_words")
