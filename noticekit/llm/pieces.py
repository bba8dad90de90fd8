"""SentencePiece encoding and decoding of text columns with a public model file.

In the vocabularies served here the white-space mark ``▁`` only opens pieces, so no piece crosses from a word into
the next one. A text is therefore cut before each run of marks, every distinct marked word is segmented once into a
table, and the text's ids are read from that table in order.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from noticekit.llm.words import small_batches

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")

# Words whose ids a task keeps; beyond this the table starts anew, so its memory is bounded.
TABLE_WORDS = 300_000
DECODED_ROWS = 500

# Words beyond this many characters are merged with a queue.
LONG_WORD = 200
NEVER = 2**31


class PieceVocabulary:
    """Pieces, merge order and special ids of a model file; small enough to be sent to every task.

    Models are refused that cut or rewrite text in another way than this module does: with
    normalisation, without byte fallback, with user-defined symbols or with marks inside pieces.
    """

    def __init__(self, path: str | None = None):
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        every = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in every]
        self.bytes = {i: int(self.names[i][1:-1], 16) for i in every if model.is_byte(i)}
        self.silent = {i for i in every if model.is_control(i)}
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.ids = {name: i for i, name in enumerate(self.names) if i not in self.bytes and i not in self.silent and not model.is_unknown(i)}
        order = {-score: rank for rank, score in enumerate(sorted({-model.get_score(i) for i in self.ids.values()}))}
        self.ranks = {name: order[model.get_score(i)] for name, i in self.ids.items()}
        as_written = model.normalize(" ﬁ  Å ") == f"{MARK}{MARK}ﬁ{MARK}{MARK}Å{MARK}"
        inner_mark = any(MARK in name.lstrip(MARK) for name in self.ids)
        unused = any(map(model.is_unused, every))
        if not as_written or inner_mark or unused or len(self.bytes) != 256 or min(self.begin, self.end) < 0:
            raise ValueError("this model cuts or rewrites texts in a way that is not supported")


class WordTable:
    """Packed ids of the distinct marked words met so far, each segmented once.

    Segmenting merges neighbours, best rank first and leftmost among equals, until no two form a piece.
    Characters outside the vocabulary become the ids of their bytes.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        self.ids, self.ranks = vocabulary.ids, vocabulary.ranks
        self.byte_ids = np.array([i for i, _ in sorted(vocabulary.bytes.items(), key=lambda item: item[1])])
        self.begin, self.end = (i.to_bytes(4, "little") for i in (vocabulary.begin, vocabulary.end))
        self.char_ids = np.full(0x110000, -1)
        self.char_ids[[ord(name) for name in self.ids if len(name) == 1]] = [i for name, i in self.ids.items() if len(name) == 1]
        merges = {(self.ids[name[:at]] << 32 | self.ids[name[at:]]): (self.ranks[name], i) for name, i in self.ids.items()
                  for at in range(1, len(name)) if name[:at] in self.ids and name[at:] in self.ids}
        self.pairs = np.array(sorted(merges))
        self.pair_ranks, self.merged = np.array([merges[pair] for pair in self.pairs.tolist()]).T
        self.words: dict[str, bytes] = {}

    def _segment(self, words: list[str]) -> list[bytes]:
        """Packed ids of words of usual length, all merged side by side."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ids = self.char_ids[codes]
        strange = codes[ids < 0]
        sizes = np.ones(len(codes), np.int64)
        sizes[ids < 0] += (strange > 0x7F).astype(int) + (strange > 0x7FF) + (strange > 0xFFFF)
        word = np.repeat(np.repeat(np.arange(len(words)), [len(w) for w in words]), sizes)
        ids = np.repeat(ids, sizes)
        ids[ids < 0] = self.byte_ids[np.frombuffer(strange.tobytes().decode("utf-32-le").encode(), np.uint8)]
        done = []
        while len(ids):
            pairs = ids[:-1] << 32 | ids[1:]
            found = np.minimum(self.pairs.searchsorted(pairs), len(self.pairs) - 1)
            joins = (self.pairs[found] == pairs) & (word[:-1] == word[1:])
            ranks = np.append(np.where(joins, self.pair_ranks[found], NEVER), NEVER)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, firsts), np.diff(firsts, append=len(word)))
            # One merge per word and step: a merge may open a better one than its equals further right.
            at = np.flatnonzero((ranks == best) & (best < NEVER))
            at = at[np.diff(word[at], prepend=-1) != 0]
            ids[at] = self.merged[found[at]]
            done.append((word[best == NEVER], ids[best == NEVER]))
            stays = best < NEVER
            stays[at + 1] = False
            word, ids = word[stays], ids[stays]
        word, ids = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        packed = ids[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _segment_long(self, word: str) -> bytes:
        """Packed ids of one word with its pairs in a queue, so that time grows hardly faster than the word."""
        parts: list[str | None] = list(word)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))

        def pair(left: int, right: int) -> list[tuple]:
            rank = self.ranks.get(parts[left] + parts[right])
            return [] if rank is None else [(rank, left, right, parts[left], parts[right])]

        waiting = [entry for i in range(len(parts) - 1) for entry in pair(i, i + 1)]
        heapq.heapify(waiting)
        while waiting:
            _, left, right, first, second = heapq.heappop(waiting)
            if parts[left] != first or parts[right] != second:
                continue
            parts[left], parts[right] = first + second, None
            following = after[left] = after[right]
            fresh = pair(before[left], left) if before[left] >= 0 else []
            if following < len(parts):
                before[following] = left
                fresh += pair(left, following)
            for entry in fresh:
                heapq.heappush(waiting, entry)
        ids = [i for part in parts if part is not None
               for i in ([self.ids[part]] if part in self.ids else self.byte_ids[list(part.encode())])]
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text between those for begin and end, as little-endian unsigned 32-bit integers."""
        if len(self.words) > TABLE_WORDS:
            self.words.clear()
        cut = [MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        fresh = {word for words in cut for word in words if word not in self.words}
        usual = [word for word in fresh if len(word) <= LONG_WORD]
        self.words.update(zip(usual, self._segment(usual)) if usual else ())
        self.words.update((word, self._segment_long(word)) for word in fresh if len(word) > LONG_WORD)
        return [b"".join([self.begin, *map(self.words.__getitem__, words), self.end]) for words in cut]


def encode_texts(rows: DataFrame, vocabulary: PieceVocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``rows`` with the ids of ``text`` in a new binary column ``ids``, four bytes each (little-endian, unsigned).

    Every text gets the ids for begin and end, also a null or empty one. Names of special pieces written in a
    text are ordinary text. A column already named ``ids`` is replaced.
    """
    kept = rows.drop(ids)
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(shared.value)
        for batch in small_batches(batches, text):
            coded = pa.array(table.encode(batch.column(text).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, coded], names=[*batch.schema.names, ids])

    return kept.mapInArrow(encode, StructType([*kept.schema, StructField(ids, BinaryType())]))


def decode_ids(rows: DataFrame, vocabulary: PieceVocabulary, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that the packed ids spell in a new column ``text``; null ids give an empty text.

    Begin and end ids spell nothing, and the mark put before the text is taken off again. Bytes that form no
    character become U+FFFD.
    """
    kept = rows.drop(text)
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        spelled = [b"" if i in known.silent else bytes([known.bytes[i]]) if i in known.bytes
                   else name.replace(MARK, " ").encode() for i, name in enumerate(known.names)]
        for batch in (batch.slice(start, DECODED_ROWS) for batch in batches for start in range(0, batch.num_rows, DECODED_ROWS)):
            texts = [b"".join(map(spelled.__getitem__, np.frombuffer(value or b"", "<u4").tolist())).removeprefix(b" ").decode("utf-8", "replace")
                     for value in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField(text, StringType())]))


def piece_digests(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Token counts of documents with checksums of their packed ids and of the text decoded from them."""
    coded = decode_ids(encode_texts(documents.select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
