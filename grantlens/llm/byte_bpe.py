"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge ranks. The same vocabulary is written here as a
sentencepiece BPE model: every byte becomes one character (code point 256 + byte), every token a
piece whose score is its negative rank, and normalisation is the identity. sentencepiece then merges
the pair with the best score first, which is the merge of lowest rank. Texts are first cut into
pre-tokens by the vocabulary's split pattern and no merge crosses their borders.
"""

from __future__ import annotations

import base64
import struct
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabulary cuts a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct pre-tokens whose ids a worker remembers before it starts anew.
CACHED_PRE_TOKENS = 300_000
#: Pre-tokens handled at a time, so that a very long text needs no list of all its pre-tokens.
PRE_TOKENS_AT_ONCE = 100_000
NO_IDS = np.empty(0, np.int32)


def read_ranks(path: str) -> list[bytes]:
    """The token of every rank, from a file of lines ``base64(token) rank`` with ranks 0, 1, 2..."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranked) - 1}")
    return [ranked[i] for i in range(len(ranked))]


def as_characters(data: bytes) -> str:
    return (np.frombuffer(data, np.uint8).astype("<u2") + 256).tobytes().decode("utf-16-le")


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _message(number: int, content: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(content)) + content


def _switch(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The serialised sentencepiece model of a ranked vocabulary; piece ids equal ranks.

    Field numbers are those of sentencepiece's public ModelProto: pieces (1: text, score, type),
    trainer (2: model type BPE) and normaliser (3: identity, no added or removed spaces).
    """
    normal, unknown, bpe = 1, 2, 2

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score)
                        + _switch(3, kind))

    pieces = [piece(as_characters(t), -float(rank), normal) for rank, t in enumerate(tokens)]
    normaliser = _message(1, b"identity") + _switch(3, 0) + _switch(4, 0) + _switch(5, 0)
    return b"".join([*pieces, piece("<unk>", 0.0, unknown), _message(2, _switch(3, bpe)),
                     _message(3, normaliser)])


class Encoder:
    """Encodes texts in a worker process; loads the model on first use there."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.model, self.pattern = model, pattern
        self._processor = None

    def __getstate__(self):
        return {"model": self.model, "pattern": self.pattern, "_processor": None}

    def encode(self, text: str) -> np.ndarray:
        if self._processor is None:
            self._processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            self._split, self._known = regex.compile(self.pattern), {}
        if len(text) <= PRE_TOKENS_AT_ONCE:
            return self._ids(self._split.findall(text))
        found, parts = [], []
        for match in self._split.finditer(text):
            found.append(match[0])
            if len(found) == PRE_TOKENS_AT_ONCE:
                parts.append(self._ids(found))
                found = []
        return np.concatenate([*parts, self._ids(found)])

    def _ids(self, pre_tokens: list[str]) -> np.ndarray:
        new = list(set(pre_tokens).difference(self._known))
        if len(self._known) + len(new) > CACHED_PRE_TOKENS:
            self._known.clear()
            new = list(set(pre_tokens))
        if new:
            data = [x.encode() for x in new]
            text, ends = as_characters(b"".join(data)), list(accumulate(map(len, data)))
            pieces = [text[a:b] for a, b in zip([0, *ends], ends)]
            ids = self._processor.encode(pieces, num_threads=1)
            self._known.update(zip(new, [array("i", x).tobytes() for x in ids]))
        return np.frombuffer(b"".join(map(self._known.__getitem__, pre_tokens)), np.int32)


def encoded_and_decoded(text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of a text's token ids (``ids``) and the bytes that these ids stand for (``decoded``); a null
    or empty text has no ids. Both come from one pass through Python, so a task needs one worker."""
    encoder = Encoder(sentencepiece_model(tokens), pattern)

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = [encoder.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, NO_IDS])))
        return pa.StructArray.from_arrays([lists, decoded_ids(lists, tokens)], ["ids", "decoded"])

    # Else Spark would encode once more inside every expression that uses the ids.
    return round_trip.asNondeterministic()(text)


def decoded_ids(lists: pa.Array, tokens: list[bytes]) -> pa.Array:
    """The bytes that lists of token ids stand for; null for a null list."""
    return pa.array([None if x is None else b"".join(map(tokens.__getitem__, x.tolist()))
                     for x in _values(lists)], pa.binary())


def _values(lists: pa.Array):
    for item in lists:
        yield item.values.to_numpy(zero_copy_only=False) if item.is_valid else None


def with_token_digests(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN,
                       text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``decoded`` (bytes) and the columns derived from them.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256``,
    all over the whole text; a null text counts as empty.
    """
    both = docs.withColumn("ids", encoded_and_decoded(F.col(text), tokens, pattern))
    return (both.withColumns({"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")})
            .withColumn("n_tokens", F.size("ids").cast("long"))
            .withColumn("ids_sha256", F.sha2(F.array_join("ids", ",").cast("binary"), 256))
            .withColumn("decoded_sha256", F.sha2("decoded", 256)))
