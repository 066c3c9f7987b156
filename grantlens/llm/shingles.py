"""Hashes of words and word shingles, computed over whole Arrow batches at once.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z count as a-z.
Its hash is a polynomial in random byte values modulo 2**64, so that all words of a block of texts
come from one multiplication and one segmented sum. All functions are deterministic: the same text
gives the same hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) << np.uint64(1) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {0: (np.ones(1, np.uint64), np.ones(1, np.uint64))}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0][0]) < n:
        size = max(n, BLOCK_BYTES)
        factors = np.ones((2, size), np.uint64)
        factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers[0] = tuple(np.cumprod(factors, axis=1, dtype=np.uint64))
    return _powers[0]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (index of the first, their UTF-8 bytes, where each begins and ends).

    Null texts count as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(where each word begins, its hash, index of each text's first word and the total)."""
    letters = ~SPACE[data]
    begins = letters.copy()
    begins[1:] &= ~letters[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = letters[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    powers, inverse = _powers_up_to(len(data))
    sums = np.add.reduceat(_BYTE[data] * powers[:len(data)], starts)
    return starts, mixed(sums * inverse[starts]), np.searchsorted(starts, bounds)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    count = max(0, len(words) - width + 1)
    found = words[:count].copy()
    for k in range(1, width):
        found = found * _STEP + words[k:k + count]
    return mixed(found)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    A text with fewer words than ``width`` has its whole word sequence as the one shingle; a text
    without words has none.
    """
    for _, data, bounds in text_blocks(texts):
        _, words, first = word_hashes(data, bounds)
        shingles = sequence_hashes(words, width)
        for a, b in zip(first[:-1], first[1:]):
            yield (np.unique(shingles[a:b - width + 1]) if b - a >= width
                   else sequence_hashes(words[a:b], max(1, b - a)))
