"""Choosing and reading embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """The rows whose vector can be compared.

    Left out are null and zero vectors, those with null, NaN or infinite components, and those whose
    length is not the commonest one (the greater of two equally common).
    """
    finite = embeddings.where(
        "embedding is not null and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    lengths = finite.groupBy(F.size("embedding").alias("n")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    return finite.where(F.size("embedding") == (common["n"] if common else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1 if len(column) else 0)
