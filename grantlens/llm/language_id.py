"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all labelled documents. The weights are trained by following the
regularised leader on a bounded sample of each language, and a temperature fitted on other documents
of the sample turns scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.features import (
    BUCKETS,
    character_ngrams,
    fitted_temperature,
    follow_regularised_leader,
    normalised,
    softmax,
)
from grantlens.llm.grouping import summed_arrays

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Of every hashed n-gram, over all rows of ``text``."""
    def count(batches):
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += character_ngrams(text.as_py()) > 0
                rows += 1
        yield pa.RecordBatch.from_pydict({
            "slot": pa.array([0, 1], pa.int32()),
            "values": pa.array([seen.tobytes(), np.array([rows]).tobytes()], pa.binary())})

    sums = summed_arrays(texts.select("text").mapInArrow(count, "slot int, values binary"), "int64")
    rows = int(sums[1][0]) if sums else 0
    return np.log((1 + rows) / (1 + sums.get(0, np.zeros(BUCKETS)))) + 1


def train(labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learns from ``doc_id``, ``text`` and ``lang``; rows without a language or text are left out.

    The weights are fitted on at most ``per_language`` documents of each language, chosen by the hash of
    their id; every fifth of them serves for calibration only.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    idf = inverse_document_frequencies(labelled)
    by_chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(by_chance))
              .where(F.col("place") <= per_language).select("doc_id").distinct())

    def rows(batches):
        for batch in batches:
            found = [normalised(character_ngrams(t.as_py()) * idf) for t in batch["text"]]
            at = [np.flatnonzero(x).astype(np.int32) for x in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "lang": batch["lang"], "at": pa.array(at, pa.list_(pa.int32())),
                "x": pa.array([x[i].astype(np.float32) for x, i in zip(found, at)], pa.list_(pa.float32()))})

    sample = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text", "lang")
              .mapInArrow(rows, "doc_id long, lang string, at array<int>, x array<float>")
              .toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")]))
    names = sample["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)
    labels = np.array([languages.index(x) for x in names])
    examples = [(a.values.to_numpy(), x.values.to_numpy()) for a, x in zip(sample["at"], sample["x"])]
    calibrating = np.arange(len(labels)) % 5 == 4
    weights = follow_regularised_leader(
        [e for e, c in zip(examples, calibrating) if not c], labels[~calibrating], BUCKETS, len(languages))
    scores = np.array([x @ weights[at] for (at, x), c in zip(examples, calibrating) if c])
    temperature = fitted_temperature(scores, labels[calibrating]) if len(scores) else 1.0
    return LanguageModel(languages, idf, weights, temperature)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (the calibrated probability of that language).

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model has
    learned no language. The whole text counts.
    """
    weighted = (model.idf[:, None] * model.weights).astype(np.float32)
    idf = model.idf.astype(np.float32)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts:
            text = text.as_py()
            if text is None or not model.languages or not _LETTER.search(text):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            counts = character_ngrams(text)
            length = float(np.linalg.norm(counts * idf))
            chance = softmax((counts @ weighted).astype(np.float64) / length / model.temperature)
            names.append(model.languages[int(np.argmax(chance))])
            scores.append(float(chance.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, training: Column, per_language: int = 600) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row.

    Only rows for which ``training`` holds teach the model; predictions look at the text alone.
    """
    model = train(docs.where(training), per_language)
    return docs.select("doc_id", (~training).alias("held_out"),
                       predicted_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
