"""Document quality by co-training a text classifier and a page-metadata classifier.

The content view sees hashed character n-grams of the text; the metadata view sees the source, the
language and the layout of the page: its length, its lines and what share of it are letters, capitals,
digits, spaces and other signs. Both learn from labelled documents. In every round each view labels
the documents of a pool that it is sure of, and the other view learns from them too. Their scores are
calibrated on labelled documents that neither has learned from, and added up as log-odds.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.features import (
    BUCKETS,
    character_ngrams,
    fitted_temperature,
    follow_regularised_leader,
    normalised,
    softmax,
)

#: Hashed places for the source and for the language among the metadata features.
NAMES = 64
METADATA = 2 * NAMES + 10


@dataclass
class QualityModel:
    weights: tuple[np.ndarray, np.ndarray]
    temperatures: tuple[float, float]
    prior: float


def content_view(text: str | None) -> np.ndarray:
    return normalised(np.sqrt(character_ngrams(text)))


def metadata_view(text: str | None, source: str | None, lang: str | None) -> np.ndarray:
    x = np.zeros(METADATA, np.float32)
    x[zlib.crc32((source or "").encode()) % NAMES] = 0.3
    x[NAMES + zlib.crc32((lang or "").encode()) % NAMES] = 0.3
    data = np.frombuffer((text or "").encode(), np.uint8)
    n = max(1, len(data))
    lines = np.count_nonzero(data == 10) + 1
    capitals = np.count_nonzero((data >= 65) & (data <= 90)) / n
    small = np.count_nonzero((data >= 97) & (data <= 122)) / n
    digits = np.count_nonzero((data >= 48) & (data <= 57)) / n
    spaces = np.count_nonzero(data <= 32) / n
    beyond_ascii = np.count_nonzero(data >= 128) / n
    signs = 1 - capitals - small - digits - spaces - beyond_ascii
    x[2 * NAMES:] = [1, np.log1p(n) / 12, np.log1p(lines) / 8, np.log1p(n / lines) / 10, capitals, small,
                     digits * 4, spaces * 2, beyond_ascii, signs * 4]
    return x


def _examples(docs: DataFrame) -> pa.Table:
    """Both views of the rows of ``docs`` (a bounded sample), with ``doc_id`` and ``quality``."""
    def rows(batches):
        for batch in batches:
            views = [(content_view(t), metadata_view(t, s, g)) for t, s, g in zip(
                *(batch[c].to_pylist() for c in ("text", "source", "lang")))]
            at = [np.flatnonzero(v[0]).astype(np.int32) for v in views]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "quality": batch["quality"],
                "at": pa.array(at, pa.list_(pa.int32())),
                "x": pa.array([v[0][i].astype(np.float32) for v, i in zip(views, at)], pa.list_(pa.float32())),
                "page": pa.array([v[1] for v in views], pa.list_(pa.float32()))})

    return (docs.select("doc_id", "quality", "text", "source", "lang")
            .mapInArrow(rows, "doc_id long, quality int, at array<int>, x array<float>, page array<float>")
            .toArrow().sort_by("doc_id"))


def co_train(views: tuple[list, list], labels: np.ndarray, rounds: int = 4, sure: float = 0.95,
             most_new: int = 200) -> QualityModel:
    """Trains on ``views`` (rows of the content view, rows of the metadata view).

    ``labels`` are 0, 1 or -1 for the pool. Every fifth labelled row is kept for calibration. A round
    moves at most ``most_new`` rows of either class from one view to the other, the surest first.
    """
    known = np.flatnonzero(labels >= 0)
    calibrating, pool = known[4::5], np.flatnonzero(labels < 0)
    taught = [labels.copy(), labels.copy()]
    for own in taught:
        own[calibrating] = -1
    sizes = (BUCKETS, METADATA)
    everything = np.arange(METADATA)
    rows = (views[0], [(everything, x) for x in views[1]])

    def fitted(v: int) -> np.ndarray:
        use = np.flatnonzero(taught[v] >= 0)
        return follow_regularised_leader([rows[v][i] for i in use], taught[v][use], sizes[v], 2,
                                         passes=5 if v else 2, rate=1.0)

    def scores(v: int, which: np.ndarray, w: np.ndarray) -> np.ndarray:
        return np.array([rows[v][i][1] @ w[rows[v][i][0]] for i in which]).reshape(-1, 2)

    weights = [fitted(0), fitted(1)]
    for _ in range(rounds if len(pool) else 0):
        new = 0
        for v in (0, 1):
            chance = softmax(scores(v, pool, weights[v]))
            for kind in (0, 1):
                open_ = taught[1 - v][pool] < 0
                best = np.argsort(-np.where(open_, chance[:, kind], 0), kind="stable")[:most_new]
                best = best[open_[best] & (chance[best, kind] >= sure)]
                taught[1 - v][pool[best]] = kind
                new += len(best)
        if not new:
            break
        weights = [fitted(0), fitted(1)]
    temperatures = tuple(fitted_temperature(scores(v, calibrating, weights[v]), labels[calibrating])
                         if len(calibrating) else 1.0 for v in (0, 1))
    share = (labels[known].sum() + 1) / (len(known) + 2)
    return QualityModel(tuple(weights), temperatures, float(np.log(share / (1 - share))))


def train(docs: DataFrame, labels: DataFrame, labelled: int = 2500, pool: int = 2500) -> QualityModel:
    """Fits the model on at most ``labelled`` labelled and ``pool`` unlabelled documents.

    Both samples are those with the smallest hashes of their ids. Labels other than 0 and 1 are ignored;
    of several labels of a document the smallest counts.
    """
    graded = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").cast("int").alias("quality")))
    by_chance = F.xxhash64(F.lit(3), "doc_id")
    ids = docs.select("doc_id").where("doc_id is not null")
    known = ids.join(graded, "doc_id").distinct().orderBy(by_chance).limit(labelled)
    others = (ids.join(graded, "doc_id", "left_anti").distinct().orderBy(by_chance).limit(pool)
              .withColumn("quality", F.lit(-1)))
    sample = F.broadcast(known.union(others))
    table = _examples(docs.select("doc_id", "text", "source", "lang").join(sample, "doc_id"))
    content = [(a.values.to_numpy(), x.values.to_numpy()) for a, x in zip(table["at"], table["x"])]
    return co_train((content, [x.values.to_numpy() for x in table["page"]]), table["quality"].to_numpy())


def quality_of(docs: DataFrame, model: QualityModel) -> Column:
    """A struct of ``score``, ``text_score``, ``page_score`` and ``keep`` for every row of ``docs``.

    Scores are probabilities that the document is good; ``keep`` is ``score >= 0.5``. A text that is
    null or blank has score 0 and is not kept. The whole text counts.
    """
    content, metadata = (w.astype(np.float32) for w in model.weights)

    @F.arrow_udf("score double, text_score double, page_score double, keep boolean")
    def score(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        found = np.zeros((len(texts), 3))
        for i, (text, source, lang) in enumerate(zip(texts, sources, langs)):
            text = text.as_py()
            if text is None or not text.strip():
                continue
            odds = [np.diff(x)[0] / t for x, t in zip(
                (content_view(text) @ content, metadata_view(text, source.as_py(), lang.as_py()) @ metadata),
                model.temperatures)]
            both = np.array([odds[0] + odds[1] - model.prior, *odds])
            found[i] = 1 / (1 + np.exp(-np.clip(both, -50, 50)))
        return pa.StructArray.from_arrays(
            [*(pa.array(found[:, k]) for k in range(3)), pa.array(found[:, 0] >= 0.5)],
            ["score", "text_score", "page_score", "keep"])

    return score(docs["text"], docs["source"], docs["lang"])


def scored_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality``, the struct of ``quality_of``; it replaces a column of that name."""
    return docs.withColumn("quality", quality_of(docs, model))
