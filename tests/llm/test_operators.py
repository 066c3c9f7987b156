"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from grantlens.llm import byte_bpe, jobs, language_id, mixing, pseudo_likelihood, quality, warc
from grantlens.llm.chunk_dedup import without_repeated_passages
from grantlens.llm.grouping import connected_components, possibly_among
from grantlens.llm.jaccard_join import similar_documents
from grantlens.llm.vector_dedup import near_duplicate_vectors
from grantlens.llm.vector_search import nearest_neighbours

ODD_TEXTS = [None, "", "  \n\t", "one", "One two", "É ß 漢字 🙂\r\n", "it's 42's  !!", "a" * 3000]


def words(chance, n, size=4000):
    return " ".join(f"w{chance.randrange(size)}" for _ in range(n))


def documents(spark, texts, **more):
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {k: F.lit(v) for k, v in more.items()})


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))


def test_encoding_equals_tiktoken_and_decodes_back(spark, tokens):
    other = tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    docs = documents(spark, ODD_TEXTS + [words(random.Random(1), 500)], ids="clash")
    for row in byte_bpe.with_token_digests(docs, tokens).collect():
        text = row["text"] or ""
        assert row["ids"] == other.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, row["ids"])).encode()).hexdigest()


def test_long_texts_are_encoded_in_parts(tokens, monkeypatch):
    encoder = byte_bpe.Encoder(byte_bpe.sentencepiece_model(tokens))
    text = words(random.Random(2), 300)
    whole = encoder.encode(text)
    monkeypatch.setattr(byte_bpe, "PRE_TOKENS_AT_ONCE", 7)
    assert (encoder.encode(text) == whole).all()


def test_similar_documents_equal_brute_force(spark):
    chance, texts = random.Random(3), list(ODD_TEXTS)
    for _ in range(25):
        base = words(chance, chance.randrange(5, 120)).split()
        for _ in range(chance.randrange(1, 7)):
            copy = [w if chance.random() > 0.02 else words(chance, 1) for w in base]
            texts.append(" ".join(copy))
    found = {r["doc_id"]: r for r in similar_documents(documents(spark, texts, set_id=1), 85, 4).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert len(set(label)) < len(label)


def test_repeated_passages_stay_in_one_document(spark):
    chance = random.Random(4)
    passages = [words(chance, 60, 10**6) for _ in range(20)]
    texts = [f"{words(chance, 80, 10**6)} {p} {words(chance, 70, 10**6)}" for p in passages for _ in range(3)]
    clean = [words(chance, 200, 10**6) for _ in range(20)] + ODD_TEXTS
    rows = without_repeated_passages(documents(spark, texts + clean, repeats="clash").drop("repeats")).collect()
    by_id = {r["doc_id"]: r for r in rows}
    for i in range(len(texts)):
        middle = " ".join(passages[i // 3].split()[20:40])
        assert (middle in by_id[i]["text"]) == (i % 3 == 0)
        assert by_id[i]["removed_words"] <= 60 and len(by_id[i]["text"].split()) >= 150
    for i, text in enumerate(clean, len(texts)):
        assert by_id[i]["text"] == text


def test_phrases_of_several_documents_are_no_passage(spark):
    chance = random.Random(14)
    phrases = [words(chance, 12, 10**6) for _ in range(20)]
    sources = [f"{words(chance, 60, 10**6)} {p} {words(chance, 60, 10**6)}" for p in phrases]
    texts = [*sources, " ".join(phrases)]
    rows = without_repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts))


def test_passages_are_cut_from_fifty_words_on(spark):
    chance = random.Random(15)
    texts, lengths = [], [chance.choice([48, 49, 50, 51, 70]) for _ in range(300)]
    for n in lengths:
        passage = " ".join(chance.choice("abcdefgh") for _ in range(n)) if n % 2 else words(chance, n, 10**6)
        texts += [f"{words(chance, 30, 10**6)} {passage} {words(chance, 30, 10**6)}" for _ in range(2)]
    removed = {r["doc_id"]: r["removed_words"] for r in without_repeated_passages(documents(spark, texts)).collect()}
    assert removed == {2 * i + k: n if k and n >= 50 else 0 for i, n in enumerate(lengths) for k in (0, 1)}


def test_mix_reaches_targets_and_repeats_itself(spark):
    chance = random.Random(5)
    docs = documents(spark, [words(chance, chance.randrange(1, 60)) for _ in range(600)] + [None, ""])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_sources(docs.repartition(3)).collect()))
    assert len(rows) == 602 and max(r["repetitions"] for r in rows) <= 2
    total = sum(r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        taken = sum(r["size"] * r["repetitions"] for r in own)
        assert abs(taken - own[0]["target"]) <= 60
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - 1.5 * total) < 1e-6 * total
    assert mixing.repeated_documents(docs).count() == sum(r["repetitions"] for r in rows)


def vectors(spark, count=1500, size=16, seed=6):
    x = np.random.default_rng(seed).normal(size=(count, size)).astype(np.float32)
    x[100:160] = x[0] + 0.05 * x[100:160]
    rows = [(i, v.tolist(), i % 2 if i > 5 else None) for i, v in enumerate(x)]
    odd = [None, [0.0] * size, [float("nan")] * size, [None] * size, [1.0]]
    rows += [(count + i, v, 0) for i, v in enumerate(odd)]
    return x.astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_vector_search_finds_nine_in_ten(spark):
    x, table = vectors(spark)
    rows = nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        own = sorted((r for r in rows if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r["score"] for r in own], distance[[r["vec_id"] for r in own]], atol=1e-12)
        hits += len({r["vec_id"] for r in own} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 150 and len(rows) == 150
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch):
    x, table = vectors(spark)
    monkeypatch.setattr("grantlens.llm.vector_dedup.TOGETHER", 400)
    monkeypatch.setattr("grantlens.llm.vector_dedup.AT_ONCE", 60)
    rows = {r["vec_id"]: r for r in near_duplicate_vectors(table.union(table.limit(50))).collect()}
    n = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([i % 2 if i > 5 else -i - 1 for i in range(len(x))])
    near = (n @ n.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert [rows[i]["n_links"] for i in range(len(x))] == near.sum(1).tolist() and near.any()
    assert all(rows[i]["kept"] == (rows[i]["component_id"] == i) for i in rows) and len(rows) == 1505


def test_archives_return_payloads_and_revisits(spark, tmp_path):
    long = "<p>é</p>" * 9000
    html = [long, "short", "short", None, "", "WARC/1.1\r\n\r\n0\r\n\r\n" * 200, long, long]
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in warc.archived_pages(pages.repartition(3), str(tmp_path / "warc")).collect()}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = i in (0, 6)
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (
            ("revisit", 7) if revisit else ("response", None))


def test_missing_segments_give_no_payload(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "x" * 50_000)], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/warc"
    records = warc.read_archives(warc.write_archives(warc.with_revisits(pages), folder), folder)
    assert records.count() > 2
    assert warc.reassembled(records).first()["payload"] == b"x" * 50_000
    assert warc.reassembled(records.where("segment != 2")).first()["payload"] is None


def test_languages_are_told_apart_on_held_out_texts(spark):
    chance = random.Random(7)
    letters = {"xa": "aeioulmnr", "xb": "ktpszqwvy", "xc": "aktbdgeio"}
    rows = [(i, " ".join("".join(chance.choices(letters[g], k=6)) for _ in range(30)), g)
            for i in range(300) for g in [sorted(letters)[i % 3]]] + [(300, None, None), (301, "12 !", "xa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    held = [r for r in rows[:300] if r[0] % 4 == 2]
    assert sum(found[i]["lang_pred"] == g for i, _, g in held) >= 0.95 * len(held)
    assert found[300]["lang_pred"] == found[301]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 and r["held_out"] == (i % 4 == 2) for i, r in found.items())


def test_quality_is_learned_from_few_labels(spark):
    chance = random.Random(8)
    texts = [(words(chance, 60) if i % 3 else words(chance, 60).upper().replace(" ", "!! ")) for i in range(400)]
    docs = documents(spark, texts + [None, " "])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400, 4)] + [(1, None)],
                                   "doc_id long, quality int")
    rows = quality.scored_quality(docs, quality.train(docs, labels)).select("doc_id", "quality.keep").collect()
    assert sum(r["keep"] == (r["doc_id"] % 3 > 0) for r in rows if r["doc_id"] < 400) >= 390
    assert not any(r["keep"] for r in rows if r["doc_id"] >= 400)


def test_usual_word_order_is_likelier_than_shuffled_words(spark):
    chance = random.Random(9)
    usual = ["the cat sat on the mat and saw a dog run by the old red barn " * 5 for _ in range(300)]
    shuffled = [" ".join(chance.sample(t.split(), len(t.split()))) for t in usual[:30]]
    rows = {r["doc_id"]: r for r in pseudo_likelihood.score_documents(
        documents(spark, usual + shuffled + [None, ""])).collect()}
    assert min(rows[i]["log_likelihood"] for i in range(300)) > max(rows[i]["log_likelihood"] for i in range(300, 330))
    assert rows[330]["n_words"] == 0 and rows[330]["mean_log_likelihood"] is None


def test_word_order_counts_in_a_small_language(spark):
    chance = random.Random(16)
    large = [" ".join(f"w{(s + k) % 1500}" for k in range(70)) for s in (chance.randrange(1500) for _ in range(600))]
    small = ["il gatto dorme sopra una sedia mentre fuori piove forte sui tetti rossi " * 5 for _ in range(20)]
    shuffled = [" ".join(chance.sample(t.split(), len(t.split()))) for t in small[:5]]
    rows = {r["doc_id"]: r["mean_log_likelihood"] for r in pseudo_likelihood.score_documents(
        documents(spark, large + small + shuffled)).collect()}
    assert min(rows[i] for i in range(600, 620)) > max(rows[i] for i in range(620, 625)) + 1


def test_likelihoods_do_not_depend_on_partitions(spark):
    chance = random.Random(17)
    docs = documents(spark, [words(chance, 80, 300) for _ in range(200)])
    one, many = ({r["doc_id"]: r["log_likelihood"] for r in pseudo_likelihood.score_documents(d).collect()}
                 for d in (docs.coalesce(1), docs.repartition(20)))
    assert all(abs(one[i] - many[i]) < 1e-3 for i in one)


def test_components_and_membership(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
    ids = spark.range(0, 3000, 3)
    passed = spark.range(3000).where(possibly_among(ids)(F.col("id")))
    assert ids.join(passed, "id").count() == 1000 and passed.count() < 1400


def test_empty_tables(spark, tokens):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert similar_documents(docs).count() == 0
    assert without_repeated_passages(docs).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert byte_bpe.with_token_digests(docs, tokens).count() == 0
    assert pseudo_likelihood.score_documents(docs).count() == 0
    assert language_id.identify_languages(docs, F.lit(True)).count() == 0
    assert quality.scored_quality(docs, quality.train(docs, labels)).count() == 0
    assert warc.archived_pages(docs.selectExpr("doc_id page_id", "text url", "text html")).count() == 0


def test_repeated_vectors_count_once(spark):
    chance = np.random.default_rng(7)
    rows = [(i, v.tolist()) for i, v in enumerate(chance.normal(size=(40, 6)))]
    once, twice = (spark.createDataFrame(r, "vec_id long, embedding array<float>") for r in (rows, rows * 2))
    assert sorted(nearest_neighbours(once, "vec_id < 5").collect()) == sorted(
        nearest_neighbours(twice, "vec_id < 5").collect())


def test_archives_tell_payloads_of_one_page_apart(spark):
    a, b, long = "a" * 2000, "b" * 5000, "long page " * 2_000_000
    rows = [(9, "u", a), (9, "u", b), (1, "u", a), (2, "u", b), (3, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r["page_id"], r["payload_digest"]): r for r in warc.archived_pages(pages).collect()}
    assert len(found) == 5
    for page, _, html in rows:
        row = found[page, hashlib.sha1(html.encode()).hexdigest()]
        assert row["payload_bytes"] == len(html) and row["refers_to"] == (9 if page in (1, 2) else None)
