"""Byte-level BPE encoding and decoding of text columns with a public vocabulary file.

The distinct words of a batch are merged together: an index holds the rank of the token
pair at every position of the batch. Each step takes every word's lowest active rank, merges
all positions of that pair, and updates the index only around the merged places, so in every
word the ranks are applied in ascending order.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from noticekit.llm.words import small_batches

# How byte-level BPE vocabularies cut text into words before merging.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A single space between two visible characters always starts a word, so text may be cut
# there first. These are the texts in which white space stands otherwise.
_UNEVEN = re.compile(r"\s |\s\Z| \s|\A\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")

REMEMBERED_WORDS = 80_000
BATCH_CHARS = 500_000
DECODED_ROWS = 500


def _byte_names() -> dict[int, str]:
    """How vocabulary files write bytes: visible Latin-1 characters as themselves, the rest from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class BytePairCoder:
    """A vocabulary with its merge ranks, and the words encoded so far in this process."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        names = _byte_names()
        byte_of = {name: byte for byte, name in names.items()}
        self.byte_ids = np.array([vocabulary[names[b]] for b in range(256)])
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        keys = np.array([vocabulary[left] << 32 | vocabulary[right] for left, right in pairs])
        self.by_pair = np.argsort(keys)
        self.pairs = keys[self.by_pair]
        self.merged = np.array([vocabulary[left + right] for left, right in pairs])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_cut = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        content = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        content |= {i: token.encode() for token, i in self.special.items()}
        parts = [content.get(i, b"") for i in range(max(content) + 1)]
        self.lengths = np.array([len(part) for part in parts])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str | tuple[str], bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens; ``len(self.merged)`` where they never merge."""
        keys = left << 32 | right
        found = np.minimum(self.pairs.searchsorted(keys), len(self.pairs) - 1)
        return np.where(self.pairs[found] == keys, self.by_pair[found], len(self.merged))

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each non-empty word as 32-bit integers, merging all words together."""
        if not words:
            return []
        coded = [word.encode() for word in words]
        lengths = np.array([len(word) for word in coded])
        tokens = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        never, starts = len(self.merged), np.cumsum(lengths) - lengths
        kept = np.ones(len(tokens), bool)
        # The index: places of tokens in unfinished words, and the rank of each with its follower.
        places, firsts = np.arange(len(tokens)), starts
        ranks = np.append(self._rank(tokens[:-1], tokens[1:]), never)
        ranks[firsts[1:] - 1] = never
        while len(places):
            lowest = np.minimum.reduceat(ranks, firsts)
            sizes = np.diff(np.append(firsts, len(places)))
            unfinished = lowest < never
            alive = np.repeat(unfinished, sizes)
            places, ranks = places[alive], ranks[alive]
            lowest, sizes = lowest[unfinished], sizes[unfinished]
            if not len(places):
                break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaa" the places overlap: every second one merges, from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            tokens[places[at]] = self.merged[ranks[at]]
            kept[places[at + 1]] = False
            last = np.zeros(len(places), bool)
            last[np.cumsum(sizes) - 1] = True
            last[at] = last[at + 1]
            stays = np.ones(len(places), bool)
            stays[at + 1] = False
            moved = np.cumsum(stays) - 1
            places, ranks, last, at = places[stays], ranks[stays], last[stays], moved[at]
            near = np.concatenate([at, at[at > 0] - 1])
            near_ranks = np.full(len(near), never)
            inner = ~last[near]
            near_ranks[inner] = self._rank(tokens[places[near[inner]]], tokens[places[near[inner] + 1]])
            ranks[near] = near_ranks
            firsts = np.flatnonzero(np.append(True, last[:-1]))
        ends = np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64)) * 4
        ids = tokens[kept].astype(np.int32).tobytes()
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, pieces: Iterable[str | tuple[str]]) -> None:
        cut = {piece: WORD.findall(piece[0] if isinstance(piece, tuple) else " " + piece) for piece in pieces}
        fresh = list({word for words in cut.values() for word in words if word not in self.words})
        self.words.update(zip(fresh, self.merge(fresh)))
        for piece, words in cut.items():
            self.pieces[piece] = b"".join(map(self.words.__getitem__, words))

    def _sections(self, text: str) -> Iterator[list[str | tuple[str]] | bytes]:
        """Pieces of the text between special tokens, and the ids of these tokens.

        A piece is text that follows a space; a one-tuple holds the text of a section's beginning.
        """
        start = 0
        for found in [*(self.special_cut.finditer(text) if self.special_cut else ()), None]:
            section = text[start: found.start() if found else len(text)]
            if section:
                pieces = _CUT.split(section) if _UNEVEN.search(section) else section.split(" ")
                pieces[0] = (pieces[0],)
                yield pieces
            if found:
                yield np.int32(self.special[found[0]]).tobytes()
                start = found.end()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as consecutive 32-bit integers; none for a null text."""
        if len(self.pieces) > REMEMBERED_WORDS or len(self.words) > REMEMBERED_WORDS:
            self.pieces.clear()
            self.words.clear()
        cut = [list(self._sections(text or "")) for text in texts]
        seen = {piece for sections in cut for section in sections if isinstance(section, list) for piece in section}
        self._learn(seen.difference(self.pieces))
        ids = self.pieces.__getitem__
        return [b"".join(section if isinstance(section, bytes) else b"".join(map(ids, section)) for section in sections)
                for sections in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of these tokens; bytes that form no character become U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        places = np.arange(total) + np.repeat(self.begins[ids] - (ends - lengths), lengths)
        return self.bytes[places].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _coder(vocabulary_json: str) -> BytePairCoder:
    return BytePairCoder(vocabulary_json)


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; ``path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(rows: DataFrame, vocabulary_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``rows`` with the token ids of ``text`` in a new column ``ids``.

    Special tokens written in a text become their ids, nothing is added or cut off, and a null or
    empty text has no tokens. A column already named ``ids`` is replaced.
    """
    kept = rows.drop(ids)
    vocabulary = rows.sparkSession.sparkContext.broadcast(vocabulary_json)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for batch in small_batches(batches, text):
            start = 0
            for group in _groups(batch.column(text).to_pylist()):
                coded = coder.encode(group)
                offsets = np.cumsum([0, *(len(part) // 4 for part in coded)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), np.int32)))
                part = batch.slice(start, len(group))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, ids])
                start += len(group)

    return kept.mapInArrow(encode, StructType([*kept.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode_ids(rows: DataFrame, vocabulary_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that the token ids spell in a new column ``text``; null ids give an empty text."""
    kept = rows.drop(text)
    vocabulary = rows.sparkSession.sparkContext.broadcast(vocabulary_json)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for batch in (batch.slice(start, DECODED_ROWS) for batch in batches for start in range(0, batch.num_rows, DECODED_ROWS)):
            values = [coder.decode(np.asarray(row.values, np.int64)) if row.is_valid else "" for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.string())], names=[*batch.schema.names, text])

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField(text, StringType())]))


def token_digests(documents: DataFrame, vocabulary_json: str) -> DataFrame:
    """Token counts of documents with checksums of their ids and of the text decoded from them."""
    coded = decode_ids(encode_texts(documents.select("doc_id", "text"), vocabulary_json).drop("text"), vocabulary_json)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
