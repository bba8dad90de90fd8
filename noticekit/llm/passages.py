"""Remove passages that an earlier document already holds.

Repeats are found level by level. At half the wanted length, each window of the full
length is stood for by one of its half-length windows, chosen by hash so that equal windows
choose alike. Only where such a half repeats in another document are windows of twice the
length compared; a longer repeat is covered by these, so no further level is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from noticekit.llm.words import Words, small_batches, split_words, text_hashes, window_hashes
from noticekit.session import new_work_dir

LENGTH = 50
_TEXT_KEY = ["n_words", "k1", "k2"]


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows that lie in one text, the number of that text and their halves' chosen hash."""
    halves = window_hashes(words.hashes, (length + 1) // 2)
    chosen, covered = halves, 1
    wanted = length - (length + 1) // 2 + 1
    while covered < wanted and len(chosen):
        step = min(covered, wanted - covered)
        chosen = np.minimum(chosen[:-step], chosen[step:])
        covered += step
    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[: len(chosen)]
    starts = np.flatnonzero(np.arange(len(chosen)) + length <= words.bounds[1:][texts])
    return starts, texts[starts], chosen[starts]


def _spaced(words: Words) -> tuple[memoryview, np.ndarray]:
    """All words, each followed by one space, and where each text begins in that."""
    data = np.frombuffer(words.buffer + b" ", np.uint8)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    kept = inside.copy()
    kept[words.ends] = True
    lengths = np.append(0, np.cumsum(words.ends - words.starts + 1))
    return memoryview(np.where(inside, data, 0x20)[kept].astype(np.uint8).tobytes()), lengths[words.bounds]


def _profile(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text").to_pylist())
            _, texts, chosen = _windows(words, length)
            new = np.append(True, (chosen[1:] != chosen[:-1]) | (texts[1:] != texts[:-1])) if len(chosen) else np.zeros(0, bool)
            offsets = texts[new].searchsorted(np.arange(batch.num_rows + 1)).astype(np.int32)
            spaced, begins = _spaced(words)
            rows = range(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(text_hashes(words, 1).view(np.int64)),
                 pa.array(text_hashes(words, 2**40).view(np.int64)),
                 pa.array([sha256(spaced[begins[i]: max(begins[i], begins[i + 1] - 1)]).digest() for i in rows], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(chosen[new].view(np.int64)))],
                names=["doc_id", *_TEXT_KEY, "sha256", "halves"])

    return profile


def _long_windows(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text").to_pylist())
            starts, texts, chosen = _windows(words, length)
            repeated = np.unique(np.asarray(batch.column("halves").flatten(), np.int64)).view(np.uint64)
            alive = np.isin(chosen, repeated)
            starts, texts = starts[alive], texts[alive]
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_hashes(words.hashes, length)[starts].view(np.int64)), batch.column("doc_id").take(pa.array(texts)),
                 pa.array((starts - words.bounds[texts]).astype(np.int32))], names=["window", "doc_id", "start"])

    return extend


class RepeatedPassages:
    """Windows of ``length`` words of ``documents`` that also start in a document with a smaller id.

    ``profile`` has a row per document with its word count, the checksum of its words and the text
    key that equal word sequences share. ``copies`` has the ids of documents whose words all
    repeat an earlier document, ``starts`` the windows of the others. ``doc_id`` should be unique; rows
    repeated as a whole get equal results. Rows without an id and null texts repeat nothing.
    """

    def __init__(self, documents: DataFrame, length: int = LENGTH):
        spark, self.length = documents.sparkSession, length
        folder = new_work_dir(spark, "repeated-passages")
        texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        schema = "doc_id long, n_words long, k1 long, k2 long, sha256 binary, halves array<long>"
        texts.mapInArrow(_profile(length), schema).write.parquet(f"{folder}/profile")
        self.profile = spark.read.schema(schema).parquet(f"{folder}/profile")
        long_enough = self.profile.where((F.col("n_words") >= length) & F.col("doc_id").isNotNull())
        first = long_enough.groupBy(*_TEXT_KEY).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        self.copies = (long_enough.select("doc_id", *_TEXT_KEY).join(first, _TEXT_KEY)
                       .where(F.col("first") < F.col("doc_id")).select("doc_id").distinct())
        halves = (long_enough.select("doc_id", "halves").join(self.copies, "doc_id", "left_anti")
                  .select("doc_id", F.explode("halves").alias("half")))
        repeated = (halves.groupBy("half").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("half"))
        candidates = halves.join(repeated, "half").groupBy("doc_id").agg(F.collect_set("half").alias("halves"))
        # Only texts with a repeated half are read again, twice.
        texts.join(candidates, "doc_id").write.parquet(f"{folder}/candidates")
        self.candidates = spark.read.schema("doc_id long, text binary, halves array<long>").parquet(f"{folder}/candidates")
        windows = self.candidates.mapInArrow(_long_windows(length), "window long, doc_id long, start int")
        earliest = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
        self.starts = (windows.join(earliest.select("window", "low"), "window").where(F.col("low") < F.col("doc_id"))
                       .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))


def _kept(words: Words, text: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the text's words that no removed window covers."""
    low, high = words.bounds[text], words.bounds[text + 1]
    cover = np.zeros(high - low + 1, np.int64)
    starts = starts[starts + length <= high - low]
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + length, -1)
    return low + np.flatnonzero(np.cumsum(cover[:-1]) == 0)


def passage_digests(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Word count, removed words and the checksum of the kept words (joined by spaces) of each document."""
    repeats = RepeatedPassages(documents, length)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text").to_pylist())
            removed, sums = [], []
            for i, starts in enumerate(batch.column("starts")):
                kept = _kept(words, i, np.asarray(starts.values, np.int64), length)
                removed.append(int(words.bounds[i + 1] - words.bounds[i]) - len(kept))
                sums.append(sha256(b" ".join(words.buffer[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist()))).digest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(sums, pa.binary())],
                                             names=["doc_id", "removed", "kept_sha256"])

    cut = (repeats.candidates.select("doc_id", "text").join(repeats.starts, "doc_id")
           .mapInArrow(digest, "doc_id long, removed long, kept_sha256 binary"))
    gone = repeats.copies.select("doc_id", F.lit(-1).cast("long").alias("removed"), F.lit(sha256(b"").digest()).alias("kept_sha256"))
    changed = cut.unionByName(gone).dropDuplicates(["doc_id"])
    return repeats.profile.select("doc_id", "n_words", "sha256").join(changed, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(F.col("removed") < 0, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.lower(F.hex(F.coalesce("kept_sha256", "sha256"))).alias("kept_sha256"))


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``; documents left without words are dropped.

    Kept stretches stay as they were written and are joined by line breaks. Documents that had no words
    before stay.
    """
    repeats = RepeatedPassages(documents, length)
    names = documents.columns
    removed = "_removed" + "_" * max(map(len, names))
    text_at, starts_at = names.index("text"), len(names)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_at):
            texts = batch.column(text_at).to_pylist()
            for i, starts in enumerate(batch.column(starts_at)):
                if starts.is_valid and texts[i]:
                    words = split_words([texts[i].encode()])
                    kept = _kept(words, 0, np.asarray(starts.values, np.int64), length)
                    runs = np.split(kept, np.flatnonzero(np.diff(kept) != 1) + 1) if len(kept) else []
                    texts[i] = "\n".join(words.buffer[words.starts[r[0]]: words.ends[r[-1]]].decode() for r in runs) or None
            columns = [pa.array(texts, pa.string()) if at == text_at else batch.column(at) for at in range(len(names))]
            changed = pa.array([s.is_valid for s in batch.column(starts_at)])
            part = pa.RecordBatch.from_arrays(columns, names=names)
            yield part.filter(pa.compute.invert(pa.compute.and_(changed, pa.compute.is_null(part.column(text_at)))))

    if not isinstance(documents.schema["text"].dataType, StringType):
        raise TypeError("text must be a string column")
    return (documents.join(repeats.copies, "doc_id", "left_anti").join(repeats.starts.withColumnRenamed("starts", removed), "doc_id", "left")
            .select(*names, removed).mapInArrow(cut, documents.schema))
