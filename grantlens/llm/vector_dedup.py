"""Near-duplicate embeddings through randomly rotated binary codes.

A vector is scaled to length one, rotated at random and reduced to the signs of its components. With the
stored factor ``f``, the inner product of the rotated vector and its own code, the code's product with any
other vector divided by ``f`` estimates the true inner product without bias, and the error has a known
bound. Only pairs whose bound reaches the threshold are recomputed exactly.

Signs from further rotations decide which vectors meet: those of one label that agree in a whole band of
signs in at least one of several tables. The number of bands follows from the number of rows and the wanted
chance that a pair at the threshold is found; pairs that are more alike are found more surely. Few rows need
no bands, and then every pair of a label is compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.grouping import connected_components, in_tasks, meetings, stored, streamed_groups
from grantlens.llm.vectors import matrix, usable_vectors

#: Vectors that one task compares with each other, and the mean number that a band should leave together.
AT_ONCE = 4000
TOGETHER = 2000
#: Width of the confidence interval, in units of the estimate's spread.
CONFIDENCE = 5.0


def rotation(size: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def bands_for(rows: int, threshold: float, missed: float) -> tuple[int, int]:
    """(signs in a band, tables) for a chance of at most ``missed`` to lose a pair at the threshold."""
    signs = max(0, round(math.log2(max(1, rows) / TOGETHER)))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if together == 1 else math.ceil(math.log(missed) / math.log(1 - together))


def linked_pairs(x: np.ndarray, turn: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs i < j with a cosine of at least ``threshold``, and how many were recomputed exactly."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    turned = x @ turn.T
    size = x.shape[1]
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (codes * turned).sum(axis=1)
    spread = np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor / math.sqrt(max(1, size - 1))
    found, recomputed = [], 0
    for at in range(0, len(x), 512):
        part = slice(at, at + 512)
        bound = codes[part] @ turned.T / factor[part, None] + CONFIDENCE * spread[part, None]
        i, j = np.nonzero(bound >= threshold - 1e-9)
        i, j = i[j > i + at] + at, j[j > i + at]
        for k in range(0, len(i), 1 << 16):
            a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            near = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
            found.append((a[near], b[near]))
        recomputed += len(i)
    none = np.empty(0, np.int64)
    return (np.concatenate([none, *(a for a, _ in found)]), np.concatenate([none, *(b for _, b in found)]),
            recomputed)


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93, missed: float = 1e-4) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every distinct ``vec_id``.

    Two vectors are linked when their labels are equal and not null and their cosine, in double precision, is
    at least ``threshold``. ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable by links and ``kept`` marks the vectors that bear it. Vectors that cannot be compared
    (see ``usable_vectors``) stay alone. Repeated rows count once.
    """
    ids = embeddings.select("vec_id").distinct()
    vectors = (usable_vectors(embeddings).where("label is not null and vec_id is not null")
               .select("vec_id", F.col("label").cast("long").alias("label"), "embedding").distinct())
    signs, tables = bands_for(vectors.count(), threshold, missed)

    def deal(batches):
        for batch in batches:
            x = matrix(batch["embedding"])
            if not len(x):
                continue
            per_turn = max(1, x.shape[1] // max(1, signs))
            bands = np.zeros((len(x), tables), np.int64)
            for t in range(tables if signs else 0):
                if t % per_turn == 0:
                    turned = x @ rotation(x.shape[1], 100 + t // per_turn).T > 0
                at = t % per_turn * signs
                own = turned[:, at:at + signs]
                bands[:, t] = own @ (1 << np.arange(own.shape[1]))
            yield batch.append_column("bands", pa.array(list(bands), pa.list_(pa.int64())))

    dealt = (vectors.mapInArrow(deal, "vec_id long, label long, embedding array<float>, bands array<long>")
             .select("*", F.posexplode("bands").alias("band_table", "band")))
    keys = ["label", "band_table", "band"]

    def compare(batches):
        turn = None
        for group in streamed_groups(batches, [*keys, "block_a", "block_b"]):
            if group.num_rows < 2:
                continue
            x, own = matrix(group["embedding"]), group["vec_id"].to_numpy()
            turn = rotation(x.shape[1], 7) if turn is None else turn
            i, j, _ = linked_pairs(x, turn, threshold)
            block, bands = group["block"].to_numpy(), matrix(group["bands"])
            # Each pair counts in the first table where it meets, and there in one task.
            one_block = group["block_a"][0].as_py() == group["block_b"][0].as_py()
            earlier = np.zeros(len(i), bool)
            for t in range(group["band_table"][0].as_py()):
                earlier |= bands[i, t] == bands[j, t]
            new = ~earlier & (own[i] != own[j]) & ((block[i] != block[j]) | one_block)
            i, j = i[new], j[new]
            if not len(i):
                continue
            links = np.bincount(np.concatenate([i, j]), minlength=len(own))
            # Every vector names the smallest one that it can reach inside the group.
            least = own.copy()
            while True:
                before = least.copy()
                np.minimum.at(least, i, before[j])
                np.minimum.at(least, j, before[i])
                if (least == before).all():
                    break
            linked = links > 0
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(own[linked]), "b": pa.array(least[linked]), "n": pa.array(links[linked])})

    found = stored(in_tasks(meetings(dealt, keys, "vec_id", AT_ONCE), keys)
                   .mapInArrow(compare, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (ids.join(counts, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))
