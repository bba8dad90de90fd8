"""Frequent phrases of a corpus by language, and how firmly their words hold together.

A sample of the documents proposes frequent words and phrases. One pass over all documents then counts exactly both
these and everything just beyond them: every word, and every phrase whose shorter parts were all proposed. If
something beyond turns out to be frequent, it joins the proposals and another pass counts what that newly opens.
When a pass adds nothing, no frequent phrase can be missing, whatever the sample held.

Tasks know the proposals as a bitmap of fixed size. A proposal's bit may also stand for other phrases; these are
counted needlessly but exactly, so a crowded bitmap costs time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticekit.llm.words import small_batches, split_words, stir
from noticekit.session import new_work_dir

# A phrase ends at punctuation and line ends; tabs and spaces stand between its words.
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_PIECE_END
_IN_WORD[[0x09, 0x20]] = False

SAMPLE_SHARE = 0.1
# Text counted at once; its phrases take some sixty times as much memory.
COUNTED_BYTES = 2_000_000
BITMAP_BITS = 26
_COUNTS = "lang string, phrase string, size int, n long"


def _joined(words: pa.Array, at: np.ndarray, size: int) -> pa.Array:
    parts = [words.take(pa.array(at + i)) for i in range(size)]
    return parts[0] if size == 1 else pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))


def _language_keys(names: Iterable[str]) -> np.ndarray:
    return np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)


def _longer(key: np.ndarray, next_word: np.ndarray) -> np.ndarray:
    """Keys of phrases that go on by one word; a single word's key is that of the word itself."""
    return stir(key * np.uint64(0x9E3779B97F4A7C15) + next_word)


def _slots(key: np.ndarray) -> np.ndarray:
    """Each phrase's bit in the bitmaps."""
    return (key >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _phrase_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``slot`` of each ``phrase`` of a ``lang``, the same as where phrases are counted in texts."""
    for batch in small_batches(batches, "phrase", COUNTED_BYTES):
        words = split_words(batch.column("phrase").cast(pa.binary()).to_pylist(), _IN_WORD)
        langs = batch.column("lang").dictionary_encode()
        first, sizes = words.bounds[:-1], np.diff(words.bounds)
        word_key = stir(words.hashes + np.repeat(_language_keys(langs.dictionary.to_pylist())[np.asarray(langs.indices)], sizes))
        key = word_key[first]
        for i in range(1, sizes.max()):
            more = sizes > i
            key[more] = _longer(key[more], word_key[first[more] + i])
        yield pa.RecordBatch.from_arrays([pa.array(_slots(key))], names=["slot"])


def _counter(longest: int, bitmaps: Broadcast):
    """Counts phrases of up to ``longest`` words in batches of ``lang`` and ``text``; ``bitmaps`` are ``known`` and ``counted``.

    A phrase is counted if the bitmap ``known`` holds all phrases one word shorter in it (without
    ``known``: always), but not if ``counted`` holds them too. The empty phrase has the number of all words.
    """
    def holds(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted = bitmaps.value
        for batch in small_batches(batches, size=COUNTED_BYTES):
            words = split_words([(text or b"").lower() for text in batch.column("text").to_pylist()], _IN_WORD)
            total = len(words.starts)
            if not total:
                continue
            langs = batch.column("lang").dictionary_encode()
            lang_key = _language_keys(langs.dictionary.to_pylist())
            lang = np.repeat(np.asarray(langs.indices), np.diff(words.bounds))
            # Words and the gaps between them in turn, of which the words are kept.
            edges = np.column_stack([words.starts, words.ends]).ravel().astype(np.int64)
            turns = pa.Array.from_buffers(pa.large_binary(), 2 * total - 1, [None, pa.py_buffer(edges), pa.py_buffer(words.buffer)])
            spelled = turns.take(pa.array(np.arange(0, 2 * total, 2))).cast(pa.binary())
            spellings = np.asarray(spelled.dictionary_encode().indices, np.int64)
            piece = np.cumsum(_PIECE_END[np.frombuffer(words.buffer, np.uint8)], dtype=np.int32)[words.starts]
            word_key = stir(words.hashes + lang_key[lang])
            key, starts = word_key, np.arange(total)
            new = np.full(total, counted is None)
            for size in range(1, longest + 1):
                at = starts[new[starts]]
                if len(at):
                    # Equal phrases get equal numbers, exactly: from their language, then word by word.
                    number = lang[at].astype(np.int64)
                    for i in range(size):
                        _, first, number, times = np.unique(number * total + spellings[at + i], return_index=True,
                                                            return_inverse=True, return_counts=True)
                    yield _rows(langs, lang, spelled, at[first], size, times)
                if size == 1 and counted is None:
                    _, first, times = np.unique(lang, return_index=True, return_counts=True)
                    yield _rows(langs, lang, spelled, first, 0, times)
                if size == longest:
                    break
                slots = _slots(key)
                inside = np.zeros(total + 1, bool)
                inside[starts] = True if known is None else holds(known, slots[starts])
                old = np.zeros(total + 1, bool)
                old[starts] = False if counted is None else holds(counted, slots[starts]) & ~new[starts]
                starts = np.flatnonzero(inside[:-1] & inside[1:])
                starts = starts[starts + size < total]
                starts = starts[piece[starts] == piece[starts + size]]
                new = ~(old[:-1] & old[1:])
                longer = key.copy()
                longer[starts] = _longer(key[starts], word_key[starts + size])
                key = longer

    def _rows(langs, lang, spelled, at, size, times) -> pa.RecordBatch:
        phrases = _joined(spelled, at, size).cast(pa.string()) if size else pa.array([""] * len(at))
        names = pc.binary_join_element_wise(phrases, langs.dictionary.take(pa.array(lang[at])), "\t")
        return pa.RecordBatch.from_arrays([names, pa.array(times.astype(np.int64))], names=["name", "n"])

    return count


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The slots of these phrases as bits; at most ``2 ** BITMAP_BITS`` bits, however many phrases there are."""
    packed = phrases.select("lang", "phrase").mapInArrow(_phrase_slots, "slot long").groupBy(F.shiftright("slot", 5).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 31 AS INT))")).alias("bits")).toArrow()
    bitmap = np.zeros(2 ** (BITMAP_BITS - 5), "<u4")
    bitmap[np.asarray(packed["at"])] = np.asarray(packed["bits"])
    return bitmap.view(np.uint8)


def frequent_phrases(documents: DataFrame, least: int = 10, longest: int = 3, share: float = SAMPLE_SHARE) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and exact count ``n`` of all phrases found ``least`` times or more.

    Words are what stands between white space and ``.,;:!?`` with A-Z in lower case; a phrase crosses no
    punctuation or line end. Overlapping places all count. The empty phrase of size 0 has the number of
    all words of its language. Rows without a language count as ``und``, null texts hold nothing.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "frequent-phrases")
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))

    def stored(rows: DataFrame, name: str, longest: int, least: int, known=None, counted=None) -> DataFrame:
        # A phrase and its language are one short text here and nothing but their number goes with them, as most rows are
        # phrases that occur once. These are dealt out before they are added up, since adding up in each task first would
        # gather them for nothing.
        parts = rows.mapInArrow(_counter(longest, spark.sparkContext.broadcast((known, counted))), "name string, n long")
        counts = parts.repartition("name").groupBy("name").agg(F.sum("n").alias("n"))
        phrase = F.substring_index("name", "\t", 1)
        words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
        (counts.where((F.col("n") >= least) | F.startswith("name", F.lit("\t")))
         .select(F.expr("substr(name, instr(name, '\t') + 1)").alias("lang"), phrase.alias("phrase"), words.alias("size"), "n")
         .write.parquet(f"{folder}/{name}"))
        return spark.read.schema(_COUNTS).parquet(f"{folder}/{name}")

    # The sample's bar is lower than its share of the real one, so that few frequent phrases fall short of it.
    proposed = stored(texts.sample(share, seed=1), "sample", longest - 1, max(2, int(least * share / 2)))
    known, counted, passes = _bitmap(proposed.where("size > 0")), None, []
    while True:
        passes.append(stored(texts, f"pass-{len(passes)}", longest, least, known, counted))
        grown = known | _bitmap(passes[-1].where(F.col("size").between(1, longest - 1)))
        if np.array_equal(grown, known):
            break
        known, counted = grown, known
    return spark.read.schema(_COUNTS).parquet(*[f"{folder}/pass-{i}" for i in range(len(passes))])


def _score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * whole² / (left * right)) in whole numbers of up to 38 digits."""
    wide = lambda count: count.cast("decimal(38,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * wide(whole) * wide(whole), wide(left) * wide(right))


def collocations(documents: DataFrame, least: int = 10, longest: int = 3, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most firmly.

    A phrase's score is that of its weakest cut into two parts. Phrases are left out if at least half
    of their places belong to one longer frequent phrase. Ties go to the more frequent phrase, then to the
    first in byte order. Fewer phrases than ``top`` are all returned; a language without frequent phrases has none.
    """
    counts = frequent_phrases(documents, least, longest)
    part = lambda name: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(name[0]))
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left_part"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("right_part"))
    scored = (cuts.join(part("left_part"), ["lang", "left_part"]).join(part("right_part"), ["lang", "right_part"])
              .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Every phrase inside a longer one, with the longer one's count.
    inside = phrases.where("size > 2").select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))))).alias("phrase"))
    hosts = inside.groupBy("lang", "phrase").agg(F.max("a").alias("host"))
    free = weakest.join(hosts, ["lang", "phrase"], "left").where("host IS NULL OR 2 * host < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                                              F.col("cut.score").cast("long").alias("score"))
