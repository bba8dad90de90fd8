"""Collocations against a brute-force count; all texts are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from noticekit.llm.phrases import _counter, collocations, frequent_phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, n string"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    common, rare = [f"w{i}" for i in range(6)] + ["Été", "ÉTÉ", "The"], [f"r{i}" for i in range(300)]
    out = []
    for i in range(250):
        words = [pick.choice(common if pick.random() < 0.8 else rare) for _ in range(pick.randint(0, 90))]
        text = "".join(w + pick.choice([" "] * 9 + ["  ", "\t", ", ", ".\n"]) for w in words)
        out.append((i, pick.choice(["en", "en", "fr", "", None]), text))
    # A phrase of one long document only, so that a sample of documents likely misses it.
    out += [(900, "en", "hidden away phrase; " * 15), (901, "de", "tied words " * 12), (902, "de", "same " * 40), (903, "fr", None),
            (904, "xx", " \t.;"), (905, "en", "x" * 300_000 + " end"), (906, None, "tied words"), (906, None, "tied words")]
    return [(*r, "clash", "clash") for r in out]


def counted(rows, longest):
    counts = Counter()
    for _, lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or ("und" if lang is None else ""), ""] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang if lang is not None else "und", " ".join(words[i:i + size])) for i in range(len(words) - size + 1))
    return counts


@pytest.mark.parametrize(("share", "longest"), [(0.1, 3), (0.5, 4), (0.0, 2)])
def test_counts_are_whole_whatever_the_sample(spark, rows, share, longest):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {(r.lang, r.phrase): r.n for r in frequent_phrases(docs, 5, longest, share).collect()}
    assert got == {key: n for key, n in counted(rows, longest).items() if n >= 5 or (n and not key[1])}


def test_collocations(spark, rows):
    counts = counted(rows, 3)
    expected = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if len(words) < 2 or a < 10:
            continue
        hosts = [n for (other, longer), n in counts.items() if other == lang and n >= 10 and longer != phrase and f" {phrase} " in f" {longer} "]
        if any(100 * n >= 50 * a for n in hosts):
            continue
        cuts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        expected.setdefault(lang, []).append((-score, -a, phrase.encode(), left, right))
    flat = {(lang, i + 1, p.decode(), -a, left, right, counts[lang, ""], -score)
            for lang, found in expected.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:20])}
    got = collocations(spark.createDataFrame(rows, SCHEMA), top=20)
    assert {tuple(r) for r in got.collect()} == flat and len(flat) > 40


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counted_phrases_carry_nothing_but_their_number():
    """Nearly every phrase of a corpus is dealt out once, so each further column costs disk space for all of them."""
    class Nothing:
        value = None, None

    texts = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": [b"One two. one", b"two"]})
    rows = [row for batch in _counter(2, Nothing)([texts]) for row in batch.to_pylist()]
    assert sorted(map(tuple, map(dict.items, rows))) == [
        (("name", name), ("n", n)) for name, n in (("\ten", 4), ("one\ten", 2), ("one two\ten", 1), ("two\ten", 2))]
