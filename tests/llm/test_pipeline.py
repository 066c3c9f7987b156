"""The corpus pipeline from end to end on the smallest tables, and its stages on odd rows.

Texts of the odd rows are made up for the tests.
"""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def words(chance, n):
    return " ".join(f"w{chance.randrange(10**6)}" for _ in range(n))


def odd_documents(spark, rows):
    """Documents with columns whose names the operators use too."""
    names = ["repeats", "removed_words", "n_words", "others", "component_id", "repetitions", "quality", "copy"]
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or ""), *[7] * len(names)) for i, t, s in rows],
        "doc_id long, text string, lang string, source string, n_chars long, "
        + ", ".join(f"{n} int" for n in names))


def test_one_row_of_each_group_stays(spark):
    chance = random.Random(1)
    same, other, own = words(chance, 90), words(chance, 90), words(chance, 90)
    docs = odd_documents(spark, [(1, same, "a"), (1, same, "a"), (None, same, None), (2, same + " x", "b"),
                                 (2, own, "b"), (3, other, "a"), (None, None, "a"), (None, "", None), (4, "one", "a")])
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    texts = Counter((r["text"] or "").removesuffix(" x") for r in kept.collect())
    assert texts == {same: 1, own: 1, other: 1, "": 2, "one": 1}
    assert corpus_pipeline.keep_one_of_similar(spark, docs.limit(0), "").count() == 0


def test_passages_are_cut_from_rows_without_an_id_of_their_own(spark):
    chance = random.Random(2)
    passage, heads = words(chance, 80), [words(chance, 60) for _ in range(4)]
    docs = odd_documents(spark, [(i, f"{h} {passage}", "a") for i, h in zip((5, 5, None, None), heads)]
                         + [(6, passage, "a"), (7, None, "a"), (7, heads[0].upper()[:40], "a")])
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    rows = left.collect()
    assert sum(passage in (r["text"] or "") for r in rows) == 1
    assert all(any(h in (r["text"] or "") for r in rows) for h in heads)
    assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)


def test_a_mix_takes_rows_one_by_one(spark):
    chance = random.Random(3)
    texts = [words(chance, 10) for _ in range(200)]
    docs = odd_documents(spark, [(None if i % 2 else 1, t, "abc"[i % 3]) for i, t in enumerate(texts)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    # 1.5 times 200 texts by weights 5, 2, 1; a source gives each of its texts twice at most
    assert abs(taken["a"] - 134) <= 1 and abs(taken["b"] - 111) <= 1 and abs(taken["c"] - 55) <= 1
    assert max(Counter(r["text"] for r in mixed.collect()).values()) == 2


def test_stages_feed_each_other(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, folder)
    single = corpus_pipeline.keep_one_of_similar(spark, good, folder)
    assert good.columns == single.columns == docs.columns
    assert 0 < single.count() <= good.count() < docs.count()
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(len(r["ids"]) == r["n_tokens"] for r in rows)
