"""Licence scans against regular expressions, and templates found in altered texts.

All texts here are made up for the tests.
"""

import random
import re

from pyspark.sql import functions as F

from grantlens.llm import licences

PIECES = ["MIT License", "mit  license.", "Apache\nLicense", "General Public License", "the mit", "license", "public",
          "general public", "LICENSE MIT LICENSE", "é-mit license", "mit-license", "mitlicense", "x", "9", "Ünï çode",
          "mit license mit license", "apache", "\x7f", "漢字", "MİT license", "\x00"]


def by_regex(text):
    lowered = re.sub("[A-Z]", lambda m: m.group(0).lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, labels = [], set()
    for phrase, label in licences.PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def scanned(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("licences", F.lit(1))
    return {r["doc_id"]: r["licences"] for r in licences.scan_licences(rows).collect()}


def test_phrases_equal_regular_expressions(spark):
    chance = random.Random(1)
    texts = [None, "", "  ", "mit", "license", "mit license" * 3, "x " * 300_000 + "MIT license"]
    texts += [chance.choice([" ", ", ", "\n"]).join(chance.choice(PIECES) for _ in range(chance.randrange(1, 30)))
              for _ in range(400)]
    found = scanned(spark, texts)
    for i, text in enumerate(texts):
        row = found[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == by_regex(text)
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_templates_are_found_in_altered_texts_only_with_their_key_phrases(spark):
    chance = random.Random(2)

    def around(text):
        filler = [f"w{chance.randrange(500)}" for _ in range(60)]
        return " ".join([*filler[:chance.randrange(60)], text, *filler])

    texts = [around(t.text.title().replace(" ", ", ", 1)) for t in licences.TEMPLATES]
    shuffled = [around(" ".join(chance.sample(t.text.split(), len(t.text.split())))) for t in licences.TEMPLATES[:8]]
    mit = licences.TEMPLATES[0].text
    more = [around(mit.replace("hereby ", "").replace("deal", "work")), around(mit.replace("free of charge", "for a fee")),
            "Licensed under CC BY-NC 4.0.", "", None]
    rows = scanned(spark, texts + shuffled + more)
    for i, template in enumerate(licences.TEMPLATES):
        assert template.label in rows[i]["labels"].split(",")
    assert rows[4]["labels"] == "bsd" and rows[10]["labels"] == "cc-by-nc"
    for i in range(len(texts), len(texts) + len(shuffled)):
        assert rows[i]["labels"] == rows[i]["base_labels"]
    assert [rows[i]["labels"] for i in range(len(texts) + len(shuffled), len(rows))] == ["mit", "", "cc-by-nc", "", ""]


def test_an_empty_table_gives_an_empty_result(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
