"""Find documents that contain benchmark questions, also with other numbers, names or units.

Numbers, names and units of both sides become typed placeholders, whatever their number of
words. Windows of these templates are looked up in every document; where some match, the question is
laid over the document at these and neighbouring offsets, so that inserted and missing words
shift it. Each of its values must stand for one value there. A second search takes names as plain
words, since they are only recognised by a capital letter, which copies may lack or have everywhere.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticekit.llm.words import ALNUM, Words, small_batches, split_words, stir, window_hashes

WINDOW = 8
# Shorter questions are only found word by word, from three words on: one or two words prove nothing.
LEAST_WORDS, LEAST_EXACT = 5, 3
# Wording that so many different questions share, such as an instruction, is no sign of any of them.
SHARED_BY = 5
# A leak has this share of the question's words, placeholders included, or this many of them.
LEAST_SHARE, QUOTED_WORDS = 0.8, 25
# Matches of one question count together if their offsets are at most so far apart.
REACH = 10
# Beside the offsets with a matching window, offsets so far away count where this many words in a row stand in place.
SHIFT, LEAST_RUN = 3, 3
# Questions held in memory at once; more are searched in further passes over the documents.
QUESTIONS_PER_PASS = 50_000

UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilograms lb lbs pound pounds ounce "
         "ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week "
         "weeks month months year years dollar dollars euro euros cent cents percent mph kmh degrees").split()

_NUMBER, _NAME, _UNIT = np.array([1, 2, 3], np.uint64)
_UNIT_HASHES = np.sort(split_words([unit.encode() for unit in UNITS]).hashes)
_IN_NUMBER, _IN_NAME = np.zeros(256, bool), np.zeros(256, bool)
_IN_NUMBER[list(b".,:/-'")] = _IN_NAME[list(b" -")] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?:;\n\r\"'(|")] = True

_RESULT = "doc_id long, item_id long, first_word long, share double, changed_values int"


def template_words(words: Words) -> np.ndarray:
    """Word hashes with numbers, names and units replaced by their placeholders.

    A name is a capitalised word that does not begin a sentence or a text.
    """
    data = np.frombuffer(words.buffer, np.uint8)
    out = words.hashes.copy()
    if not len(out):
        return out
    first = data[words.starts]
    before, earlier = data[words.starts - 1], data[words.starts - 2]
    inside = ~_ENDS_SENTENCE[before] & ~_ENDS_SENTENCE[earlier]
    opens = words.bounds[:-1][np.diff(words.bounds) > 0]
    inside[opens] = False
    out[(first >= 0x41) & (first <= 0x5A) & inside] = _NAME
    out[(first >= 0x30) & (first <= 0x39)] = _NUMBER
    found = np.minimum(_UNIT_HASHES.searchsorted(words.hashes), len(_UNIT_HASHES) - 1)
    # A unit needs its number: "5 m" but not "I m".
    after_number = np.append(False, out[:-1] == _NUMBER)
    out[(_UNIT_HASHES[found] == words.hashes) & after_number] = _UNIT
    return out


@dataclass
class Tokens:
    """Words of a batch, with each number and each name as one token.

    ``templates`` holds placeholders for values, ``values`` the hash of what stands there, ``places`` the first
    word of each token; the tokens of text ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    templates: np.ndarray
    values: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def tokens(words: Words, kinds: int) -> Tokens:
    """Tokens with placeholders for numbers and units (``kinds`` 1), also for names (2), or for nothing (0)."""
    if not kinds or not len(words.hashes):
        return Tokens(words.hashes, words.hashes, np.arange(len(words.hashes)), words.bounds)
    templates = template_words(words)
    if kinds == 1:
        templates = np.where(templates == _NAME, words.hashes, templates)
    gap = np.frombuffer(words.buffer, np.uint8)[words.ends[:-1]]
    same = (templates[1:] == templates[:-1]) & (words.starts[1:] == words.ends[:-1] + 1)
    joined = same & ((templates[1:] == _NUMBER) & _IN_NUMBER[gap] | (templates[1:] == _NAME) & _IN_NAME[gap])
    opens = np.append(True, ~joined)
    places = np.flatnonzero(opens)
    inner = (np.arange(len(opens)) - places[np.cumsum(opens) - 1]).astype(np.uint64)
    values = np.add.reduceat(stir(words.hashes + stir(inner)), places)
    return Tokens(templates[places], values, places, places.searchsorted(words.bounds))


def question_indexes(questions: list[bytes]) -> list[QuestionIndex]:
    """Indexes that together find every question of ``LEAST_EXACT`` words; numbering is that of ``questions``."""
    out = [QuestionIndex(questions, 2), QuestionIndex(questions, 1)]
    # Questions that are hardly more than values are only found word by word.
    bare = [text if len(template) < LEAST_WORDS else None for text, template in zip(questions, out[1].templates)]
    plain = QuestionIndex(bare, 0)
    return [*out, plain] if plain.windows else out


class QuestionIndex:
    """Template windows of questions with the question and place that each comes from."""

    def __init__(self, questions: list[bytes | None], kinds: int):
        self.kinds = kinds
        words = split_words(questions, ALNUM, fold_case=True)
        own = tokens(words, kinds)
        parts = [slice(a, b) for a, b in zip(own.bounds[:-1], own.bounds[1:])]
        self.templates, self.values = [own.templates[part] for part in parts], [own.values[part] for part in parts]
        is_value = (template_words(words) <= _UNIT)[own.places]
        self.is_value = [is_value[part] for part in parts]
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        rows: dict[int, list[tuple[np.ndarray, int]]] = {}
        for i, template in enumerate(self.templates):
            if len(template) >= (LEAST_WORDS if kinds else LEAST_EXACT):
                size = min(WINDOW, len(template))
                rows.setdefault(size, []).append((window_hashes(template, size), i))
        # For each question the words that tell it from others.
        self.telling: dict[int, np.ndarray] = {}
        for size, parts in rows.items():
            hashes = np.concatenate([h for h, _ in parts])
            self._mark_telling(size, parts, hashes)
            owner = np.concatenate([np.full(len(h), i) for h, i in parts])
            place = np.concatenate([np.arange(len(h)) for h, _ in parts])
            order = np.argsort(hashes, kind="stable")
            self.windows[size] = hashes[order], owner[order], place[order]

    def _mark_telling(self, size: int, parts: list[tuple[np.ndarray, int]], hashes: np.ndarray) -> None:
        # Questions that differ only in their values are one question here.
        whole = np.concatenate([np.full(len(h), h.sum() + np.uint64(len(h))) for h, _ in parts])
        _, once = np.unique(stir(hashes + stir(whole)), return_index=True)
        known, n = np.unique(hashes[once], return_counts=True)
        for own, i in parts:
            rare = n[known.searchsorted(own)] < SHARED_BY
            words = np.zeros(len(own) + size - 1, bool)
            for step in range(size):
                words[step:step + len(own)] |= rare
            self.telling[i] = words if words.any() else ~words

    def find(self, words: Words) -> Iterator[tuple[int, int, int, float, int]]:
        """Text number, question number, first word, share in place and changed values of each leak."""
        own = tokens(words, self.kinds)
        hits = [np.zeros((3, 0), np.int64)]
        for size, (hashes, owner, place) in self.windows.items():
            windows = window_hashes(own.templates, size)
            low = hashes.searchsorted(windows)
            at = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == windows)
            text = own.bounds[1:].searchsorted(at, "right")
            inside = at + size <= own.bounds[text + 1]
            at, text = at[inside], text[inside]
            low, n = low[at], hashes.searchsorted(windows[at], "right") - low[at]
            entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            hits.append(np.stack([np.repeat(text, n), owner[entry], np.repeat(at, n) - place[entry]]))
        text, question, start = np.unique(np.concatenate(hits, axis=1), axis=1)
        if not len(text):
            return
        apart = (np.diff(text) != 0) | (np.diff(question) != 0) | (np.diff(start) > REACH)
        edges = [0, *(np.flatnonzero(apart) + 1).tolist(), len(text)]
        for a, b in zip(edges, edges[1:]):
            leak = self._lay_over(own, int(text[a]), int(question[a]), start[a:b])
            if leak:
                yield int(text[a]), int(question[a]), *leak

    def _lay_over(self, own: Tokens, text: int, question: int, starts: np.ndarray) -> tuple[int, float, int] | None:
        """First word, share in place and changed values of a question at ``starts`` and offsets beside them."""
        template, values = self.templates[question], self.values[question]
        size, low, high = len(template), int(own.bounds[text]), int(own.bounds[text + 1])
        best, chosen = self._runs(own, low, high, template, values, starts, 1)
        if not best.all():
            beside = np.setdiff1d(starts[:, None] + np.arange(-SHIFT, SHIFT + 1), starts)
            more, other = self._runs(own, low, high, template, values, beside, LEAST_RUN)
            chosen = np.where(more > best, other, chosen)
            best = np.maximum(more, best)
        covered = best > 0
        telling = self.telling[question]
        if any(there.sum() < min(LEAST_SHARE * len(there), QUOTED_WORDS) for there in (covered, covered[telling])):
            return None
        there = np.flatnonzero(covered)
        stands = covered.copy()
        if self.kinds < 2:
            # Names without a placeholder differ where they were changed; the words around them tell.
            changed = ~covered[1:-1] & covered[:-2] & covered[2:] & (chosen[:-2] == chosen[2:])
            stands[1:-1] |= changed
            chosen[1:-1] = np.where(changed, chosen[:-2], chosen[1:-1])
        slots = np.flatnonzero(stands & self.is_value[question])
        mapping = set(zip(values[slots].tolist(), own.values[slots + chosen[slots]].tolist()))
        if len({a for a, _ in mapping}) < len(mapping):
            return None
        first = max(int(chosen[there[0]]), low)
        return int(own.places[first] - own.places[low]), float(len(there) / size), sum(a != b for a, b in mapping)

    @staticmethod
    def _runs(own: Tokens, low: int, high: int, template: np.ndarray, values: np.ndarray, offsets: np.ndarray,
              least: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place of a question the longest run in place around it, from ``least`` words, and its offset."""
        size = len(template)
        best, chosen = np.zeros(size, np.int64), np.zeros(size, np.int64)
        rows = max(1, 1_000_000 // size)
        for part in (offsets[i:i + rows] for i in range(0, len(offsets), rows)):
            at = part[:, None] + np.arange(size)
            inside = (at >= low) & (at < high)
            at = np.clip(at, low, high - 1)
            same = np.zeros((len(part), size + 2), np.int8)
            # A value may look like a plain word on one side, as the first word of a sentence does.
            same[:, 1:-1] = inside & ((own.templates[at] == template) | (own.values[at] == values))
            edges = np.flatnonzero(np.diff(same.ravel()))
            first, length = edges[::2], edges[1::2] - edges[::2]
            runs = np.zeros(same.size, np.int64)
            long = length >= least
            steps = np.repeat(first[long] + 1 - np.cumsum(length[long]) + length[long], length[long]) + np.arange(length[long].sum())
            runs[steps] = np.repeat(length[long], length[long])
            runs = runs.reshape(same.shape)[:, 1:-1]
            top = runs.argmax(axis=0)
            longest = runs[top, np.arange(size)]
            chosen = np.where(longest > best, part[top], chosen)
            best = np.maximum(longest, best)
        return best, chosen


def _questions(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The questions as lists of (item_id, text) of about ``QUESTIONS_PER_PASS`` each."""
    questions = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    passes = max(1, math.ceil(questions.count() / QUESTIONS_PER_PASS))
    for i in range(passes):
        part = questions.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        yield benchmark.sparkSession.sparkContext.broadcast([(row["item_id"], bytes(row["text"])) for row in part.toLocalIterator()])


def _matches(texts: list[bytes | None], indexes: list[QuestionIndex]) -> dict[tuple[int, int], list]:
    """First word, share in place and changed values of each (text, question) that leaks."""
    best: dict[tuple[int, int], list] = {}
    words = split_words(texts, ALNUM, fold_case=True)
    for index in indexes:
        found = {}
        for text, question, *match in index.find(words):
            found.setdefault((text, question), match)
        for key, match in found.items():
            if key not in best or match[1] > best[key][1]:
                best[key] = match
    return best


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark questions contained in documents, one row per document and question.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Whole texts are
    searched. A leak has four fifths of the question's words in place, or 25 words of a long one, and as much of the
    words that it does not share with many other questions. ``first_word`` is
    the first place, ``share`` the part of the question in place there and ``changed_values`` how many of its
    numbers, names and units differ. Questions of three or
    four words are only found word by word. Null texts and shorter questions match nothing; repeated questions are
    each reported.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def search(questions: Broadcast) -> DataFrame:
        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = question_indexes([text for _, text in questions.value])
            for batch in small_batches(batches):
                ids = batch.column("doc_id").to_pylist()
                found = [(ids[text], questions.value[question][0], *match)
                         for (text, question), match in _matches(batch.column("text").to_pylist(), indexes).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*found) if found else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int32()))],
                    names=["doc_id", "item_id", "first_word", "share", "changed_values"])

        return texts.mapInArrow(rows, _RESULT)

    return functools.reduce(DataFrame.unionByName, map(search, _questions(benchmark)))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark question; each is judged and passed on in one reading."""
    def clean(kept: DataFrame, questions: Broadcast) -> DataFrame:
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = question_indexes([text for _, text in questions.value])
            for batch in small_batches(batches):
                stays = np.ones(batch.num_rows, bool)
                stays[[text for text, _ in _matches(batch.column("text").cast(pa.binary()).to_pylist(), indexes)]] = False
                yield batch.filter(pa.array(stays))

        return kept.mapInArrow(keep, documents.schema)

    return functools.reduce(clean, _questions(benchmark), documents)
