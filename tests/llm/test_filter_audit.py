"""Filter interactions against a count document by document. All texts here are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from grantlens.llm.filter_audit import FILTERS, audit_filters


def failures(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in zip(FILTERS, (
        len(words) < 50, 100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text), copy)) if failed}


def by_hand(rows, labels):
    smallest = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    docs = [(source or "", failures(text or "", doc_id is not None and doc_id > smallest[text or ""]),
             labels.get(doc_id, (None, None))) for doc_id, text, source in rows]
    found, removals = {}, Counter()
    for order in map("".join, permutations(FILTERS)):
        for part in {d[0] for d in docs}:
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                lost = [d for d in left if name in d[1]]
                failing = [d for d in docs if d[0] == part and name in d[1]]
                left = [d for d in left if name not in d[1]]
                removals[part, name] += len(lost)
                found[part, order, step] = [
                    len(left), len(lost), len(failing) - len(lost), sum(d[1] == {name} for d in failing),
                    sum(d[2][0] == 1 for d in lost), sum(d[2][1] == 1 for d in lost)]
    return {key: (*values, removals[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def test_interactions_equal_a_count_by_hand(spark, tmp_path):
    chance = random.Random(5)

    def text():
        words = [f"w{chance.randrange(chance.choice([30, 3000]))}" for _ in range(chance.choice([20, 49, 50, 90]))]
        return chance.choice([" ", "\n", "\x0b "]).join(words) + chance.choice(["", "", " #", " É" + "ABC " * 9])

    texts = [None, "", " ", "x " * 60, "É" * 70] + [text() for _ in range(40)]
    rows = [(i, chance.choice(texts), chance.choice([None, "", "a", "b"])) for i in range(300)]
    rows += chance.sample(rows, 30) + [(None, chance.choice(texts), "a") for _ in range(9)]
    rows += [(i, texts[7], "a") for i in range(400, 900)]
    chance.shuffle(rows)
    labels = {i: (chance.choice([0, 1, None]), chance.choice([0, 1, None])) for i in range(0, 350, 2)}
    folder = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int").repartition(
        9).write.parquet(folder)
    graded = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(spark, folder, graded, batches=3).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == by_hand(rows, labels)
    assert len(found) == 3 * 600


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    folder = str(tmp_path / "documents.parquet")
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(folder)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark, folder, labels).count() == 0
