"""Finding licences in texts with a positional index of licence templates.

A template is a licence notice or the opening of a licence text. How rare its words are is measured on
the whole corpus. In a file, the rarest words of a template that the file has are looked up in the
template's positions; the differences between place in the file and place in the template vote for where
the template would begin. Where enough of the words agree, and the template's key phrases stand at their
place, the licence is found, although other words may differ. Fixed phrases are found the same way, with
every word in its place.

A word is a run of digits, letters a-z and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.shingles import text_blocks, word_hashes


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    key_phrases: tuple[str, ...]


#: Phrases that name a licence wherever they stand, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Openings of well-known licences and the notices that refer to them.
TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files the software to deal in the software without restriction",
             ("free of charge to any person", "associated documentation files")),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except "
             "in compliance with the license", ("except in compliance with the license",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu general public license as published by the free software foundation",
             ("gnu general public license", "free software foundation")),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public "
             "license as published by the free software foundation", ("gnu lesser general public license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", ("source and binary forms", "following conditions are met")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
             "fee is hereby granted", ("with or without fee is hereby granted",)),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("unencumbered software", "public domain")),
    Template("cc-by", "licensed under cc by 4 0", ("cc by 4 0",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license",
             ("creative commons attribution 4 0",)),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
             ("creative commons attribution noncommercial",)),
)

#: Rarest words of a template that are looked up, the share of them that must agree on a place, and by how
#: many words places may differ where words were left out or added.
LOOKED_UP, AGREEING, SLACK = 8, 0.7, 3

#: Bytes of words as they are, all others as a space.
_WORDS = np.full(256, 0x20, np.uint8)
for _a, _b in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _WORDS[_a:_b] = np.arange(_a, _b)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, index of each text's first word and the total)."""
    return word_hashes(_WORDS[data], bounds)[1:]


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(data, np.array([0, len(data)]))[0]


class LicenceIndex:
    """Positions of all words of the templates and phrases.

    ``document_frequency`` maps word hashes to the number of texts that have the word; a word it lacks
    counts as rarest.
    """

    def __init__(self, templates: tuple[Template, ...] = TEMPLATES, phrases: dict[str, str] | None = None,
                 document_frequency: dict[int, int] | None = None):
        self.templates, self.phrases = templates, PHRASES if phrases is None else phrases
        texts = [t.text for t in templates] + [p for t in templates for p in t.key_phrases] + list(self.phrases)
        self.vocabulary = np.unique(np.concatenate([_hashes(t) for t in texts]))
        frequency = document_frequency or {}
        order = sorted(range(len(self.vocabulary)), key=lambda i: (frequency.get(int(self.vocabulary[i]), 0), i))
        self.rarity = np.empty(len(order), np.int64)  # 0 is the rarest word
        self.rarity[order] = np.arange(len(order))

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number in the vocabulary, -1 for others."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, -1)

    def present(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """In how many texts each word of the vocabulary occurs."""
        numbers = self._numbers(words)
        places = np.flatnonzero(numbers >= 0)
        texts = np.searchsorted(firsts, places, "right")
        pairs = np.unique(texts * len(self.vocabulary) + numbers[places])
        return np.bincount(pairs % len(self.vocabulary), minlength=len(self.vocabulary))

    def _phrase_places(self, phrase: str, numbers: np.ndarray, places: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Where all words of ``phrase`` stand in their places; its rarest word is looked up first."""
        wanted = self._numbers(_hashes(phrase))
        rarest = int(np.argmin(self.rarity[wanted]))
        starts = places[numbers[places] == wanted[rarest]] - rarest
        ends = firsts[np.searchsorted(firsts, starts + rarest, "right")]
        heads = firsts[np.searchsorted(firsts, starts + rarest, "right") - 1]
        starts = starts[(starts >= heads) & (starts + len(wanted) <= ends)]
        for k, word in enumerate(wanted):
            starts = starts[numbers[starts + k] == word]
        return starts

    def _template_places(self, template: Template, numbers: np.ndarray, places: np.ndarray,
                         firsts: np.ndarray, key_places: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(texts that have the template, share of its looked-up words in place)."""
        wanted = self._numbers(_hashes(template.text))
        distinct = np.unique(wanted)
        by_rarity = distinct[np.argsort(self.rarity[distinct])]
        rank = np.full(len(self.vocabulary), -1)
        rank[by_rarity] = np.arange(len(by_rarity))
        hits = places[rank[numbers[places]] >= 0]
        if not len(hits):
            return hits, hits.astype(float)
        texts, ranks = np.searchsorted(firsts, hits, "right") - 1, rank[numbers[hits]]
        pairs, which = np.unique(texts * len(distinct) + ranks, return_inverse=True)
        owner = pairs // len(distinct)
        rarest = np.arange(len(pairs)) - np.searchsorted(owner, owner) < LOOKED_UP  # in each text
        hits, texts, ranks = (x[rarest[which]] for x in (hits, texts, ranks))

        votes = [(hits[at] - place, texts[at], ranks[at]) for place, word in enumerate(wanted)
                 if len(at := np.flatnonzero(ranks == rank[word]))]
        begins, texts, ranks = (np.concatenate(x) for x in zip(*votes))
        order = np.lexsort((begins, texts))
        begins, texts, ranks = begins[order], texts[order], ranks[order]
        apart = (np.diff(texts) != 0) | (np.diff(begins) > SLACK)
        group = np.concatenate([[0], np.cumsum(apart)])
        heads = np.concatenate([[0], np.flatnonzero(apart) + 1])
        tails = np.concatenate([heads[1:], [len(group)]]) - 1
        agreeing = np.bincount(np.unique(group * len(distinct) + ranks) // len(distinct))
        share = agreeing / min(LOOKED_UP, len(distinct))
        good = share >= AGREEING
        for phrase in template.key_phrases:
            key = self._numbers(_hashes(phrase))
            place = next(i for i in range(len(wanted)) if np.array_equal(wanted[i:i + len(key)], key))
            at = key_places[phrase]
            low, high = begins[heads] + place - SLACK, begins[tails] + place + SLACK
            good &= np.searchsorted(at, low) < np.searchsorted(at, high, "right")
        return texts[heads][good], share[good]

    def scan(self, words: np.ndarray, firsts: np.ndarray) -> list[dict]:
        """For every text its number of words, the places of the phrases and the labels found."""
        found = [dict(n_words=int(b - a), places=[], base=set(), labels=set(), score=0.0)
                 for a, b in zip(firsts[:-1], firsts[1:])]
        numbers = self._numbers(words)
        places = np.flatnonzero(numbers >= 0)
        if not len(places):
            return found
        for phrase, label in self.phrases.items():
            for start in self._phrase_places(phrase, numbers, places, firsts):
                text = int(np.searchsorted(firsts, start, "right")) - 1
                found[text]["places"].append(int(start - firsts[text]))
                found[text]["base"].add(label)
                found[text]["score"] = 1.0
        keys = {p: np.sort(self._phrase_places(p, numbers, places, firsts))
                for t in self.templates for p in t.key_phrases}
        for template in self.templates:
            for text, share in zip(*self._template_places(template, numbers, places, firsts, keys)):
                found[text]["labels"].add(template.label)
                found[text]["score"] = max(found[text]["score"], float(share))
        return found


def measured_index(docs: DataFrame) -> LicenceIndex:
    """The index with word frequencies counted over all texts of ``docs``."""
    index = LicenceIndex()

    def count(batches):
        total = np.zeros(len(index.vocabulary), np.int64)
        for batch in batches:
            for _, data, bounds in text_blocks(batch["text"]):
                total += index.present(*_words(data, bounds))
        yield pa.RecordBatch.from_pydict({"word": pa.array(range(len(total)), pa.int32()), "n": pa.array(total)})

    counts = docs.select("text").mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return LicenceIndex(document_frequency={int(index.vocabulary[r["word"]]): r["n"] for r in counts.collect()})


def scan_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licences``, a struct that replaces a column of that name: ``n_words``; ``n_base``,
    ``first_word`` and ``last_word`` of the places where a fixed phrase stands (null without one);
    ``base_labels`` of the phrases and ``labels`` of phrases and templates, sorted and joined by commas; and
    ``score``, 1 for a phrase, else the largest share of a found template's looked-up words in place.

    A null text counts as empty. Repeated rows get equal results; other columns do not matter.
    """
    index = measured_index(docs)

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                 "score double")
    def licences(texts: pa.Array) -> pa.Array:
        rows = [row for _, data, bounds in text_blocks(texts) for row in index.scan(*_words(data, bounds))]
        columns = {
            "n_words": pa.array([r["n_words"] for r in rows], pa.int64()),
            "n_base": pa.array([len(r["places"]) for r in rows], pa.int64()),
            "first_word": pa.array([min(r["places"], default=None) for r in rows], pa.int64()),
            "last_word": pa.array([max(r["places"], default=None) for r in rows], pa.int64()),
            "base_labels": pa.array([",".join(sorted(r["base"])) for r in rows], pa.string()),
            "labels": pa.array([",".join(sorted(r["base"] | r["labels"])) for r in rows], pa.string()),
            "score": pa.array([r["score"] for r in rows], pa.float64())}
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return docs.withColumn("licences", licences(docs["text"]))
