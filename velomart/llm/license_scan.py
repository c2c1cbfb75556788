"""License notices in texts, found by an exact set-similarity join with notice templates.

A block is as many consecutive words as a template has. It matches if it holds at least
``PERCENT`` of the template's distinct words. Template words are ordered by how often all
texts use them, rarest first. A matching block must hold one of the first few (the
prefix), so only places around those rare words are looked at. A block near a text's
edge that is too short (length filter), or whose first match comes too late in the order
to leave enough words (position filter), is passed over.

Short phrases such as "mit license" are found word by word beside the templates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.words import NOT_ALPHANUMERIC, bounded, split_words

PERCENT = 90

#: Phrases that name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common license notices, in lower case and without punctuation.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]

MATCH = "array<struct<label: string, start: long, stop: long, containment: double>>"


def word_hashes(words: list[str]) -> np.ndarray:
    return split_words(pa.array([" ".join(words)]), NOT_ALPHANUMERIC).hashes()


def _count(vocabulary: list[str]):
    known = word_hashes(vocabulary)
    order = np.argsort(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), dtype=np.int64)
        for batch in bounded(batches):
            hashes = split_words(batch.column(0), NOT_ALPHANUMERIC, lower=True).hashes()
            at = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
            total += np.bincount(order[at[known[order][at] == hashes]], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary), pa.array(total)], ["word", "count"])
    return run


def word_counts(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often all texts use each word of a fixed vocabulary."""
    counts = texts.select("text").mapInArrow(_count(vocabulary), "word string, count long").groupBy("word").agg(F.sum("count"))
    return {**dict.fromkeys(vocabulary, 0), **dict(counts.collect())}


class Template:
    """A template's distinct words, rarest first, and how many of them a block needs."""

    def __init__(self, label: str, text: str, counts: dict[str, int]):
        words = text.split()
        distinct = sorted(set(words), key=lambda w: (counts[w], w))
        self.label, self.length = label, len(words)
        self.needed = -(-PERCENT * len(distinct) // 100)
        self.size = len(distinct)
        self.prefix = self.size - self.needed + 1
        self.rank = {int(h): i for i, h in enumerate(word_hashes(distinct))}

    def matches(self, hashes: np.ndarray, places: np.ndarray) -> list[tuple[int, int, float]]:
        """All matching blocks of one text, which hold one of ``places``: start, stop, containment."""
        found, tried = [], -1
        for place in places.tolist():
            for start in range(max(tried + 1, place - self.length + 1, 0), place + 1):
                tried = start
                block = hashes[start:start + self.length]
                if len(block) < self.needed:
                    continue
                ranks = {self.rank[h] for h in block.tolist() if h in self.rank}
                if not ranks or self.size - min(ranks) < self.needed or len(ranks) < self.needed:
                    continue
                found.append((start, start + len(block), len(ranks) / self.size))
        return found


def _phrase_places(hashes: np.ndarray, owner: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Words at which all words of the phrase follow each other in one text."""
    last = len(hashes) - len(phrase) + 1
    if last <= 0:
        return np.zeros(0, dtype=np.int64)
    fits = owner[:last] == owner[len(phrase) - 1:]
    for i, h in enumerate(phrase):
        fits &= hashes[i:last + i] == h
    return np.flatnonzero(fits)


def _scan(templates: list[Template]):
    phrases = [(label, word_hashes(text.split())) for text, label in PHRASES.items()]
    rare = np.unique(np.array([h for t in templates for h, r in t.rank.items() if r < t.prefix], dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words = split_words(batch.column(1), NOT_ALPHANUMERIC, lower=True)
            hashes, count = words.hashes(), np.diff(words.first)
            owner = np.repeat(np.arange(len(count)), count)
            base = [[] for _ in count]
            for label, phrase in phrases:
                for place in _phrase_places(hashes, owner, phrase).tolist():
                    base[owner[place]].append((label, place - int(words.first[owner[place]])))
            near = np.flatnonzero(rare[np.minimum(np.searchsorted(rare, hashes), len(rare) - 1)] == hashes)
            matches = [[] for _ in count]
            for text in np.unique(owner[near]).tolist():
                own = hashes[words.first[text]:words.first[text + 1]]
                places = near[np.searchsorted(near, words.first[text]):np.searchsorted(near, words.first[text + 1])]
                at, found = places - words.first[text], hashes[places].tolist()
                for t in templates:
                    mine = np.array([t.rank.get(h, t.prefix) < t.prefix for h in found])
                    matches[text] += [{"label": t.label, "start": a, "stop": b, "containment": c}
                                      for a, b, c in t.matches(own, at[mine])]
            starts = [[p for _, p in b] for b in base]
            named = [sorted({x for x, _ in b}) for b in base]
            every = [sorted({*n, *(m["label"] for m in ms)}) for n, ms in zip(named, matches, strict=True)]
            score = [max([float(bool(n)), *(m["containment"] for m in ms)]) for n, ms in zip(named, matches, strict=True)]
            kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("containment", pa.float64())]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(count), pa.array([len(p) for p in starts], pa.int64()),
                pa.array([min(p, default=None) for p in starts], pa.int64()),
                pa.array([max(p, default=None) for p in starts], pa.int64()),
                pa.array(named, pa.list_(pa.string())), pa.array(every, pa.list_(pa.string())), pa.array(score, pa.float64()),
                pa.array(matches, kind),
            ], ["doc", "n_words", "n_phrases", "first_phrase", "last_phrase", "phrase_labels", "labels", "score", "matches"])
    return run


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices of each text.

    Returns ``doc``, ``n_words``, ``n_phrases`` with the word places ``first_phrase`` and
    ``last_phrase`` (null without one), ``phrase_labels``, ``labels`` (with those of
    notices), ``score`` (1 for a phrase, else the best containment) and ``matches``, all
    blocks that match a notice, overlapping ones included. Null and empty texts have no words. Every row gives one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    counts = word_counts(texts, sorted({w for _, t in TEMPLATES for w in t.split()}))
    return texts.mapInArrow(_scan([Template(label, text, counts) for label, text in TEMPLATES]), (
        "doc long, n_words long, n_phrases long, first_phrase long, last_phrase long, "
        f"phrase_labels array<string>, labels array<string>, score double, matches {MATCH}"))
