"""Find software and content licences named or quoted in documents.

Each licence template is indexed by its rarest words and their places in it. Where those
words stand in a document at the same distances, the template may begin there, and it
counts once its key phrase is found word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticekit.llm.words import ALNUM, Words, small_batches, split_words


@dataclass(frozen=True)
class Template:
    """A licence text in lower case; ``key`` is the phrase in it that must stand word by word."""

    label: str
    text: str
    key: str
    base: bool = False


# Short names whose every place is counted.
NAMES = tuple(Template(label, phrase, phrase, True) for label, phrase in (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
))

# Variants and opening sentences of licence texts.
TEXTS = (
    Template("gpl-2", "gnu general public license version 2", "general public license version 2"),
    Template("gpl-3", "gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("epl", "eclipse public license", "eclipse public license"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify and or distribute this software"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
)

# Words of a template that are looked up; the rest is only compared at the places they give.
ANCHORS = 2

_RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
           "base_labels string, labels string, score double")


def _words(texts: Iterable[bytes | None]) -> Words:
    return split_words(texts, ALNUM, fold_case=True)


class TemplateIndex:
    """Templates with the anchors to look up; ``frequency`` has the documents that hold each word."""

    def __init__(self, templates: Iterable[Template], frequency: dict[str, int]):
        self.templates = tuple(templates)
        vocabulary = vocabulary_of(self.templates)
        hashes = _words(word.encode() for word in vocabulary).hashes
        order = np.argsort(hashes)
        self.hashes, number = hashes[order], {vocabulary[i]: n for n, i in enumerate(order)}
        self.texts = [np.array([number[w] for w in t.text.split()]) for t in self.templates]
        self.keys = []
        for template in self.templates:
            words, key = template.text.split(), template.key.split()
            at = next(i for i in range(len(words)) if words[i: i + len(key)] == key)
            self.keys.append(np.arange(at, at + len(key)))
        # From the key phrase, because the rest of a licence text may be missing.
        self.anchors = [sorted(key.tolist(), key=lambda i: (frequency.get(template.text.split()[i], 0), i))[:ANCHORS]
                        for template, key in zip(self.templates, self.keys)]

    def find(self, words: Words) -> Iterator[tuple[Template, np.ndarray, np.ndarray]]:
        """Each template with the words where it begins and the share of its words in place there."""
        found = np.minimum(self.hashes.searchsorted(words.hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[found] == words.hashes)
        # Numbers of the words that occur in templates, with room to look past either end.
        room = max(map(len, self.texts))
        code = np.full(len(words.hashes) + 2 * room, -1, np.int16)
        code[known + room] = found[known]
        places: dict[int, np.ndarray] = {n: known[found[known] == n] for n in {int(t[a]) for t, anchors in zip(self.texts, self.anchors) for a in anchors}}
        ends = words.bounds[1:]
        for template, text, key, anchors in zip(self.templates, self.texts, self.keys, self.anchors):
            starts = places[int(text[anchors[0]])] - anchors[0]
            for anchor in anchors[1:]:
                starts = np.intersect1d(starts, places[int(text[anchor])] - anchor, assume_unique=True)
            first, last = starts + key[0], starts + key[-1]
            # The whole key phrase has to stand in one document.
            starts = starts[ends.searchsorted(first, "right") == ends.searchsorted(last, "right")]
            if not len(starts):
                continue
            same = code[starts[:, None] + room + np.arange(len(text))] == text
            verified = same[:, key].all(axis=1)
            if verified.any():
                yield template, starts[verified] + key[0], same[verified].mean(axis=1)


def vocabulary_of(templates: Iterable[Template]) -> list[str]:
    return sorted({word for template in templates for word in template.text.split()})


def document_frequency(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of a small vocabulary occurs, over all documents."""
    hashes = _words(word.encode() for word in vocabulary).hashes
    order = np.argsort(hashes)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in small_batches(batches):
            words = _words(batch.column("text").to_pylist())
            found = np.minimum(hashes[order].searchsorted(words.hashes), len(hashes) - 1)
            known = np.flatnonzero(hashes[order][found] == words.hashes)
            document = words.bounds[1:].searchsorted(known, "right")
            pairs = np.unique(document * len(vocabulary) + order[found[known]])
            total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(vocabulary)), pa.int32()), pa.array(total)], names=["word", "n"])

    counts = (documents.select(F.col("text").cast("binary").alias("text"))
              .mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect())
    return {vocabulary[word]: n for word, n in counts}


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = NAMES + TEXTS) -> DataFrame:
    """Licences found in the whole text of each document, one row per document.

    ``n_base``, ``first_word`` and ``last_word`` count and bound the places of the short
    names; ``base_labels`` and ``labels`` are the distinct labels, sorted and joined by
    commas, without and with those of longer texts. ``score`` is the largest share of a found
    template's words that stand in place, 0 where nothing is found. Null and empty texts have
    no words.
    """
    index = TemplateIndex(templates, document_frequency(documents, vocabulary_of(templates)))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = _words(batch.column("text").to_pylist())
            rows = batch.num_rows
            n_base, score = np.zeros(rows, np.int64), np.zeros(rows)
            first, last = np.full(rows, math.inf), np.full(rows, -math.inf)
            base_labels: dict[int, set[str]] = {}
            labels: dict[int, set[str]] = {}
            for template, starts, share in index.find(words):
                document = words.bounds[1:].searchsorted(starts, "right")
                np.maximum.at(score, document, share)
                if template.base:
                    n_base += np.bincount(document, minlength=rows)
                    np.minimum.at(first, document, starts - words.bounds[document])
                    np.maximum.at(last, document, starts - words.bounds[document])
                for i in np.unique(document).tolist():
                    labels.setdefault(i, set()).add(template.label)
                    if template.base:
                        base_labels.setdefault(i, set()).add(template.label)
            joined = lambda found: pa.array([",".join(sorted(found.get(i, ()))) for i in range(rows)])
            place = lambda values: pa.array([int(v) if math.isfinite(v) else None for v in values], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(n_base), place(first), place(last),
                 joined(base_labels), joined(labels), pa.array(score)],
                names=[field.split()[0] for field in _RESULT.split(", ")])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(scan, _RESULT))
