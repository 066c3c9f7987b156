"""Whitening of embeddings by an eigendecomposition that is updated as vectors arrive.

Every task keeps the spectrum of the covariance of the vectors that it has seen. New vectors come as
rank-one terms: each moves the eigenvalues to the roots of the secular equation, found between the old
ones, and turns the eigenvectors; directions that a term does not touch, and repeated eigenvalues, are set
aside first (deflation). Spectra of tasks are combined the same way, eigenpair by eigenpair, with one more
term for the distance of their means. A last distributed pass computes the covariance within the combined
eigenvectors and corrects them (Rayleigh-Ritz), which leaves rounding errors only.

Components are fitted on whole numbers, ``floor(1024 * entry) + 100000``, whose sums are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.grouping import summed_arrays
from grantlens.llm.vectors import matrix

EPSILON = np.finfo(float).eps
SCALE, SHIFT = 1024, 100_000


def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (columns) of ``diag(poles) + z z'``; ``poles`` rise strictly and no
    entry of ``z`` is zero.

    Each root is bisected as a distance from the pole nearest to it, so that close roots stay exact. The
    eigenvectors belong to a slightly changed ``z`` that has exactly these roots, which keeps them
    orthogonal."""
    squares, k = z * z, len(poles)
    width = np.append(np.diff(poles), squares.sum())
    origin = np.arange(k)
    middle = 1 + (squares / (poles - poles[:, None] - width[:, None] / 2)).sum(axis=1)
    upper = (middle < 0) & (origin < k - 1)
    origin = origin + upper
    away = poles - poles[origin][:, None]  # from each root's origin to all poles
    low = np.where(upper, -width / 2, 0)
    high = np.where(upper, 0, np.where(np.arange(k) < k - 1, width / 2, width))
    for _ in range(70):
        root = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            below = 1 + (squares / (away - root[:, None])).sum(axis=1) < 0
        low, high = np.where(below, root, low), np.where(below, high, root)
    root = (low + high) / 2
    distance = away - root[:, None]  # pole minus root
    distance = np.where(distance == 0, np.finfo(float).tiny, distance)
    gaps = np.abs(poles - poles[:, None]) + np.eye(k)
    exact = np.sign(z) * np.exp((np.log(np.abs(distance)).sum(axis=0) - np.log(gaps).sum(axis=0)) / 2)
    vectors = exact / distance
    return poles[origin] + root, (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T


def rank_one_update(values: np.ndarray, vectors: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``vectors diag(values) vectors' + term term'``, eigenvalues rising."""
    z = vectors.T @ term
    size = z @ z
    negligible = 8 * EPSILON * max(values[-1], size)
    if size <= negligible:
        return values, vectors
    vectors = vectors.copy()
    starts = np.flatnonzero(np.append(True, np.diff(values) > negligible))
    for a, b in zip(starts, np.append(starts[1:], len(values))):
        if b - a > 1 and (length := np.linalg.norm(z[a:b])) > 0:  # equal values: gather z in one direction
            mirror = z[a:b].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
            z[a:b] -= 2 * mirror * (mirror @ z[a:b])
            z[a:b - 1] = 0
    touched = np.flatnonzero(np.abs(z) * np.sqrt(size) > negligible)
    if not len(touched):
        return values, vectors
    roots, turned = secular_roots(values[touched], z[touched])
    values = values.copy()
    values[touched], vectors[:, touched] = roots, vectors[:, touched] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number of vectors, their exact sums, and the spectrum of their scatter about the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def with_terms(self, n: int, sums: np.ndarray, terms: np.ndarray) -> Spectrum:
        """Adds ``n`` vectors with these sums, whose scatter about their mean is ``terms' terms``."""
        values, vectors = self.values, self.vectors
        if self.n and n:
            apart = sums / n - self.sums / self.n
            terms = np.vstack([terms, apart * np.sqrt(self.n * n / (self.n + n))])
        for term in terms:
            values, vectors = rank_one_update(values, vectors, term)
        return Spectrum(self.n + n, self.sums + sums, values, vectors)

    def with_vectors(self, x: np.ndarray) -> Spectrum:
        """Adds vectors (rows of whole numbers). They are reduced to the rows of their triangular factor,
        at most one a dimension, which have the same scatter as all of them."""
        sums = x.sum(axis=0, dtype=np.int64)
        return self.with_terms(len(x), sums, np.linalg.qr(x - sums / len(x), mode="r"))

    def with_spectrum(self, other: Spectrum) -> Spectrum:
        terms = other.vectors.T * np.sqrt(np.maximum(other.values, 0))[:, None]
        return self.with_terms(other.n, other.sums, terms[other.values > 0])


def whole_numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.floor(matrix(column) * SCALE).astype(np.int64) + SHIFT


def fit_list(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """The rows to fit and whiten, and the length of their vectors.

    Left out are null and empty vectors, those with null, NaN or infinite entries or entries beyond 10**12,
    and those whose length is not the commonest one (the greater of two equally common)."""
    usable = embeddings.where("size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < 1e12)")
    common = (usable.groupBy(F.size("embedding").alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    size = common["size"] if common else 0
    return usable.where(F.size("embedding") == size), size


def combined_spectrum(usable: DataFrame, size: int, lanes: int = 16) -> Spectrum:
    """The spectrum of all vectors: one a task, combined in two steps."""
    schema = "n long, sums array<long>, spectrum_values array<double>, vectors array<double>"

    def row(s: Spectrum) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "n": pa.array([s.n], pa.int64()), "sums": pa.array([s.sums], pa.list_(pa.int64())),
            "spectrum_values": pa.array([s.values], pa.list_(pa.float64())),
            "vectors": pa.array([s.vectors.ravel()], pa.list_(pa.float64()))})

    def fit(batches):
        seen = Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                seen = seen.with_vectors(whole_numbers(batch["embedding"]))
        if seen.n:
            yield row(seen)

    def combine(batches):
        seen = Spectrum.empty(size)
        for batch in batches:
            for n, *arrays in zip(batch["n"].to_pylist(), *(batch[c] for c in batch.schema.names[1:])):
                sums, values, vectors = (a.values.to_numpy() for a in arrays)
                seen = seen.with_spectrum(Spectrum(n, sums, values, vectors.reshape(size, size)))
        if seen.n:
            yield row(seen)

    parts = usable.select("embedding").mapInArrow(fit, schema).withColumn("lane", F.spark_partition_id() % lanes)
    some = parts.repartition("lane").drop("lane").mapInArrow(combine, schema)
    found = some.repartition(1).mapInArrow(combine, schema).first()
    if found is None:
        return Spectrum.empty(size)
    return Spectrum(found["n"], np.array(found["sums"]), np.array(found["spectrum_values"]),
                    np.array(found["vectors"]).reshape(size, size))


@dataclass
class Whitening:
    """A fitted whitening: the number and sums of its vectors, its components (columns) with their
    eigenvalues, the trace of the covariance, and the largest entry by which the covariance of the
    whitened vectors differs from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.eigenvalues))


def covariance(usable: DataFrame, center: np.ndarray, axes: np.ndarray, n: int) -> np.ndarray:
    """Covariance of all vectors along ``axes`` (columns), from one pass."""
    def products(batches):
        total = np.zeros((axes.shape[1] + 1, axes.shape[1]))
        for batch in batches:
            if batch.num_rows:
                along = (whole_numbers(batch["embedding"]) - center) @ axes
                total[1:] += along.T @ along
                total[0] += along.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"slot": pa.array([0], pa.int32()), "values": pa.array([total.tobytes()])})

    total = summed_arrays(usable.select("embedding").mapInArrow(products, "slot int, values binary"), "float64")[0]
    total = total.reshape(-1, axes.shape[1]) / n
    return total[1:] - np.outer(total[0], total[0])


def fit_whitening(usable: DataFrame, size: int, components: int = 8) -> Whitening:
    """Fits on all rows of ``usable``. Only directions in which the vectors vary become components."""
    spectrum = combined_spectrum(usable, size)
    if not spectrum.n:
        return Whitening(0, spectrum.sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    center = spectrum.sums / spectrum.n
    axes = np.linalg.qr(spectrum.vectors)[0]
    within = covariance(usable, center, axes, spectrum.n)
    values, turned = np.linalg.eigh((within + within.T) / 2)
    best = np.argsort(-values, kind="stable")[:components]
    best = best[values[best] > 1e-12 * max(values[-1], EPSILON)]
    fitted = Whitening(spectrum.n, spectrum.sums, axes @ turned[:, best], values[best], float(np.trace(within)))
    if len(best):
        spread = covariance(usable, center, fitted.components / np.sqrt(fitted.eigenvalues), spectrum.n)
        fitted.identity_error = float(np.abs(spread - np.eye(len(best))).max())
    return fitted


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums over the dimensions of ``(n * x - sums)**2``; None where a long cannot hold one."""
    reach = float(np.abs(x).max(initial=0)) * n + float(np.abs(sums).max(initial=0))
    if reach < 2**62:
        apart = x * n - sums
        if float(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 2**62:
            return (apart * apart).sum(axis=1).tolist()
    exact = ((x.astype(object) * n - sums.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in exact]


def whitened_embeddings(embeddings: DataFrame, components: int = 8) -> tuple[DataFrame, Whitening]:
    """The rows of ``fit_list`` with ``whitened``, a struct of ``deviation`` (long) and ``along`` (an entry
    per component), which replaces a column of that name; and the fitted model.

    Repeated rows count each time. An empty table, or one whose vectors are all equal, has no components."""
    usable, size = fit_list(embeddings)
    model = fit_whitening(usable, size, components)

    @F.arrow_udf("deviation long, along array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        x = whole_numbers(vectors)
        return pa.StructArray.from_arrays(
            [pa.array(squared_deviations(x, model.n, model.sums), pa.int64()),
             pa.array(list(model.apply(x)), pa.list_(pa.float64()))], ["deviation", "along"])

    return usable.withColumn("whitened", whiten(usable["embedding"])), model
