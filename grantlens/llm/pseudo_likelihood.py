"""Masked pseudo-likelihood of documents under a small bidirectional window network.

Every word is predicted from the two words before and the two after it. The network predicts the word's
class; the number of classes grows with the number of distinct words. Frequent words have classes of their
own, the others share classes by hash. Within its class a word has its share of the class's occurrences in
the corpus. The sum of the logarithms of these conditional probabilities scores a document: odd word
sequences and rare words score low.

Word counts are exact and come from all texts. Tasks hold the counts of frequent words; those of the others
are joined to the texts. A class is predicted in two steps, its row in a square table and its place
in the row, so the work for a word grows with the root of the number of classes. Every position trains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.grouping import stored, streamed_groups, summed_arrays
from grantlens.llm.shingles import text_blocks, word_hashes

OFFSETS = (-2, -1, 1, 2)
HIDDEN = 24
#: Words that train one copy of the network. A smaller corpus is gone through repeatedly, but not so often that
#: the network learns its odd texts by heart.
SHARD_WORDS = 1 << 21
MOST_PASSES = 4
BATCH = 512
HIGHEST = np.float32(80)
WORDS_AT_ONCE = 1 << 12
#: Logarithms are added up as whole multiples of this, so that their order does not matter.
LOG_UNIT = 2.0 ** -24


class Vocabulary:
    """Classes of words, and the counts of those that are frequent.

    Class 0 stands for a place outside the text, then come the words with classes of their own and at last
    ``shared`` classes for the others.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, own: int, totals: np.ndarray):
        order = np.lexsort((words, -counts))
        classes = np.zeros(len(words), np.int64)
        classes[order[:own]] = np.arange(1, min(own, len(words)) + 1)
        self.own, self.shared = min(own, len(words)), len(totals)
        at = np.argsort(words)
        self.words, self.classes, self.counts = words[at], classes[at], counts[at]
        shared = self.classes == 0
        self.classes[shared] = self.shared_class(self.words[shared])
        in_own = self.classes <= self.own
        per_class = np.zeros(1 + self.own + self.shared)
        per_class[self.classes[in_own]] = self.counts[in_own]
        per_class[1 + self.own:] = totals
        np.subtract.at(per_class, self.shared_class(self.words[in_own]), self.counts[in_own])
        self.width = int(np.ceil(np.sqrt(len(per_class))))
        self.per_class = np.zeros(self.width ** 2)
        self.per_class[:len(per_class)] = per_class

    def shared_class(self, words: np.ndarray) -> np.ndarray:
        return 1 + self.own + words % self.shared

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of every word, and its count or 0 where only the table of all words has it."""
        words = words.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        return np.where(held, self.classes[at], self.shared_class(words)), np.where(held, self.counts[at], 0)


def counted_words(docs: DataFrame) -> DataFrame:
    """(``word``, ``n``): the hash of every distinct word and how often it occurs."""
    def count(batches):
        for batch in batches:
            found = [word_hashes(data, bounds)[1] for _, data, bounds in text_blocks(batch["text"])]
            words, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "n": pa.array(n)})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary_of(counts: DataFrame) -> Vocabulary | None:
    """Classes for twice the root of the distinct words, and counts for 32 times the root, or more."""
    sizes = sorted(((r["n"], r["words"]) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()),
                   reverse=True)
    distinct = sum(words for _, words in sizes)
    if not distinct:
        return None
    own, held = max(2048, int(2 * distinct ** 0.5)), max(1 << 16, int(32 * distinct ** 0.5))
    reached = np.cumsum([words for _, words in sizes])
    least = sizes[max(0, int(np.searchsorted(reached, held, "right")) - 1)][0]
    frequent = counts.where(F.col("n") >= least).toArrow()
    shared = own // 16
    totals = np.zeros(shared)
    for row in counts.groupBy(F.pmod("word", F.lit(shared)).alias("c")).agg(F.sum("n").alias("n")).collect():
        totals[row["c"]] = row["n"]
    return Vocabulary(frequent["word"].to_numpy(), frequent["n"].to_numpy(), own, totals)


def initial_network(vocabulary: Vocabulary) -> list[np.ndarray]:
    """Weights of the words around, of the rows, of the places, and the sign of each unit in each row."""
    chance, width = np.random.default_rng(11), vocabulary.width
    shapes = ((len(OFFSETS) * width ** 2, HIDDEN), (HIDDEN, width), (HIDDEN, width))
    return [*(chance.normal(0, 0.1, s).astype(np.float32) for s in shapes),
            chance.choice([-1, 1], (width, HIDDEN)).astype(np.float32)]


def usual_scores(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of how often each row, and each place of a row, occurs without regard to context."""
    table = vocabulary.per_class.reshape(vocabulary.width, -1) + 1e-3
    rows, places = np.log(table.sum(axis=1)), np.log(table)
    return (rows - rows.max()).astype(np.float32), (places - places.max(axis=1, keepdims=True)).astype(np.float32)


def contexts(classes: np.ndarray, first: np.ndarray, n_classes: int) -> np.ndarray:
    """The input rows for the classes around every word (words x offsets), class 0 beyond the text's ends."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    around = np.zeros((len(classes), len(OFFSETS)), np.int64)
    for i, k in enumerate(OFFSETS):
        a, b = (slice(0, k), slice(-k, None)) if k < 0 else (slice(k, None), slice(0, -k))
        around[b, i] = np.where(text[a] == text[b], classes[a], 0)
    return around + np.arange(len(OFFSETS)) * n_classes


def shares_of(scores: np.ndarray, usual: np.ndarray, total: int) -> np.ndarray:
    """Exponentials of ``scores + usual``, in place of ``scores``, so that each row adds up to ``1 / total``.
    They stay far below the limit, which only guards against an overflow."""
    scores += usual
    np.minimum(scores, HIGHEST, out=scores)
    np.exp(scores, out=scores)
    scores *= (1 / (scores.sum(axis=1) * np.float32(total)))[:, None]
    return scores


def hidden_layer(network: list[np.ndarray], around: np.ndarray) -> np.ndarray:
    return np.tanh(sum(network[0][around[:, k]] for k in range(len(OFFSETS))))


def train_on(network: list[np.ndarray], squares: list[np.ndarray], usual: tuple[np.ndarray, np.ndarray],
             around: np.ndarray, classes: np.ndarray, rate: float = 0.1) -> None:
    """One pass of Adagrad over the given positions, in place."""
    def update(k, gradient, rows=slice(None)):
        squares[k][rows] += gradient * gradient
        network[k][rows] -= rate * gradient / (np.sqrt(squares[k][rows]) + 1e-6)

    def summed_rows(index, values):
        order = np.argsort(index)
        ordered = index[order]
        begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        return np.add.reduceat(values[order], begins), ordered[begins]

    for at in range(0, len(classes), BATCH):
        near = around[at:at + BATCH]
        row, place = np.divmod(classes[at:at + BATCH], len(usual[0]))
        every = np.arange(len(row))
        hidden, signs = hidden_layer(network, near), network[3][row]
        signed = hidden * signs
        row_error = shares_of(hidden @ network[1], usual[0], len(row))
        place_error = shares_of(signed @ network[2], usual[1][row], len(row))
        row_error[every, row] -= np.float32(1 / len(row))
        place_error[every, place] -= np.float32(1 / len(row))
        signed_back = place_error @ network[2].T
        back = (row_error @ network[1].T + signed_back * signs) * (1 - hidden ** 2)
        update(1, hidden.T @ row_error)
        update(2, signed.T @ place_error)
        update(3, *summed_rows(row, signed_back * hidden))
        update(0, *summed_rows(near.ravel(), np.repeat(back, len(OFFSETS), axis=0)))


def trained_network(docs: DataFrame, vocabulary, n_words: int) -> list[np.ndarray]:
    """The network trained on all positions.

    Documents are dealt to shards of equal size by a hash of their id and text. The first shard trains the
    start; from there every shard trains a copy, and the copies are averaged, weighted by positions.
    Shards and their order depend on the documents only, not on how the table is stored.
    """
    shards = max(1, round(n_words / SHARD_WORDS))
    key = F.xxhash64("doc_id", "text")
    dealt = docs.select("text", key.alias("key"), F.pmod(key, F.lit(shards)).alias("shard"))
    network = initial_network(vocabulary.value)
    sizes = np.cumsum([w.size for w in network])

    def classes_of(batches):
        for batch in batches:
            found = []
            for _, data, bounds in text_blocks(batch["text"]):
                _, words, first = word_hashes(data, bounds)
                classes = vocabulary.value.look_up(words)[0].astype(np.uint32)
                found += [classes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_pydict({
                "shard": batch["shard"], "key": batch["key"], "classes": pa.array(found, pa.binary())})

    for part in ([dealt.where("shard = 0")] if shards > 1 else []) + [dealt]:
        def train(batches, start=network):
            usual = usual_scores(vocabulary.value)
            for shard in streamed_groups(batches, ["shard"]):
                texts = [np.frombuffer(x.as_buffer(), np.uint32) for x in shard["classes"]]
                classes = np.concatenate(texts).astype(np.int64)
                if not len(classes):
                    continue
                around = contexts(classes, np.cumsum([0, *map(len, texts)]), vocabulary.value.width ** 2)
                own = [w.copy() for w in start]
                squares = [np.zeros_like(w) for w in own]
                order = np.random.default_rng(12).permutation(len(classes))
                for _ in range(min(MOST_PASSES, max(1, SHARD_WORDS // 2 // len(classes)))):
                    train_on(own, squares, usual, around[order], classes[order])
                values = np.concatenate([w.ravel() for w in own]).astype(np.float64) * len(classes)
                yield pa.RecordBatch.from_pydict({
                    "slot": pa.array([0, 1], pa.int32()),
                    "values": pa.array([values.tobytes(), np.array([float(len(classes))]).tobytes()], pa.binary())})

        sequences = part.mapInArrow(classes_of, "shard long, key long, classes binary")
        sums = summed_arrays(sequences.repartition(shards, "shard").sortWithinPartitions("shard", "key")
                             .mapInArrow(train, "slot int, values binary"), "float64")
        if sums:
            mean = (sums[0] / sums[1][0]).astype(np.float32)
            network = [w.reshape(old.shape) for w, old in zip(np.split(mean, sizes[:-1]), network)]
    return network


def class_log_likelihoods(classes: np.ndarray, first: np.ndarray, usual: tuple[np.ndarray, np.ndarray],
                          network: list[np.ndarray]) -> np.ndarray:
    """The logarithm of the probability of every word's class given the words around it."""
    def log_chance(scores, usual, wanted):
        scores += usual
        np.minimum(scores, HIGHEST, out=scores)
        own = scores[np.arange(len(scores)), wanted]
        return own - np.log(np.exp(scores, out=scores).sum(axis=1))

    around, found = contexts(classes, first, len(usual[0]) ** 2), np.empty(len(classes))
    for at in range(0, len(classes), WORDS_AT_ONCE):
        part = slice(at, at + WORDS_AT_ONCE)
        row, place = np.divmod(classes[part], len(usual[0]))
        hidden = hidden_layer(network, around[part])
        found[part] = log_chance(hidden @ network[1], usual[0], row)
        found[part] += log_chance((hidden * network[3][row]) @ network[2], usual[1][row], place)
    return found


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` of every row.

    The sum and the mean are over all words of the whole text. A null, empty or blank text has no words,
    log-likelihood 0 and a null mean. Equal texts have equal scores.
    """
    docs = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext
    counts = stored(counted_words(docs))
    found = vocabulary_of(counts)
    if found is None:
        return docs.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("log_likelihood"),
                           F.lit(None).cast("double").alias("mean_log_likelihood"))
    vocabulary = context.broadcast(found)
    model = context.broadcast(trained_network(docs, vocabulary, counts.agg(F.sum("n")).first()[0]))
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))

    def rare_words(batches):
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first_text, data, bounds in text_blocks(batch["text"]):
                _, words, first = word_hashes(data, bounds)
                rare = np.flatnonzero(vocabulary.value.look_up(words)[1] == 0)
                text = np.searchsorted(first, rare, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array(words[rare].view(np.int64)), "key": pa.array(keys[first_text + text])})

    def score(batches):
        usual = usual_scores(vocabulary.value)
        log_totals = np.log(np.maximum(vocabulary.value.per_class, 1))
        for batch in batches:
            sums, sizes, rare = [np.empty(0)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for _, data, bounds in text_blocks(batch["text"]):
                _, words, first = word_hashes(data, bounds)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                classes, n = vocabulary.value.look_up(words)
                chances = class_log_likelihoods(classes, first, usual, model.value)
                chances += np.log(np.maximum(n, 1)) - log_totals[classes]
                sums.append(np.bincount(text, chances, len(bounds) - 1))
                sizes.append(np.diff(first))
                rare.append(np.bincount(text[n == 0], minlength=len(bounds) - 1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "key": batch["key"], "n_words": pa.array(np.concatenate(sizes)),
                "known": pa.array(np.concatenate(sums)), "n_rare": pa.array(np.concatenate(rare))})

    # Rows with one id and text share a key; the mean over all their rare words is that of each.
    units = F.round(F.log("n") / LOG_UNIT).cast("long")
    rare = (keyed.select("text", "key").mapInArrow(rare_words, "word long, key long").join(counts, "word")
            .groupBy("key").agg((F.sum(units) / F.count("*") * LOG_UNIT).alias("mean_log_count")))
    scores = keyed.mapInArrow(score, "doc_id long, key long, n_words long, known double, n_rare long")
    total = F.col("known") + F.col("n_rare") * F.coalesce("mean_log_count", F.lit(0.0))
    return scores.join(rare, "key", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))
