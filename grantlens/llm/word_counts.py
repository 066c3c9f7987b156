"""Word frequencies of a whole corpus in a table of fixed size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grantlens.llm.grouping import summed_arrays
from grantlens.llm.shingles import text_blocks, word_hashes


def word_counts(docs: DataFrame, counters: int) -> np.ndarray:
    """How often the words of each counter occur in all texts; a word's counter is its hash modulo
    ``counters``, a multiple of 16."""
    slots = 16

    def count(batches):
        counts = np.zeros(counters, np.int64)
        for batch in batches:
            for _, data, bounds in text_blocks(batch["text"]):
                words = word_hashes(data, bounds)[1] % np.uint64(counters)
                counts += np.bincount(words.astype(np.int64), minlength=counters)
        yield pa.RecordBatch.from_pydict({
            "slot": pa.array(range(slots), pa.int32()),
            "values": pa.array([x.tobytes() for x in counts.reshape(slots, -1)], pa.binary())})

    sums = summed_arrays(docs.select("text").mapInArrow(count, "slot int, values binary"), "int64")
    none = np.zeros(counters // slots, np.int64)
    return np.concatenate([sums.get(i, none) for i in range(slots)])
