"""Words and word windows of a batch of texts as arrays of 64-bit hashes.

A batch is turned into one byte buffer and cut into words with array operations, so the
cost is a few passes over the bytes and no Python object per word. All separators are
single ASCII bytes, so cutting UTF-8 bytes equals cutting characters. Hashes depend only
on the bytes of a word: every executor and every run computes the same value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

# White space as ASCII text knows it: tab, line feed, vertical tab, form feed, carriage return, space.
_SPACES = (*range(0x09, 0x0E), 0x20)
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(_SPACES)] = False

# Letters, digits and every byte of a non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

# Bytes hashed at once; bounds the working memory whatever the length of the texts.
PIECE_BYTES = 1 << 17

# Text handled at once by the operators; longer texts are handled alone. Word arrays take some twenty times as much memory.
BATCH_BYTES = 500_000

_RANDOM = np.random.Generator(np.random.PCG64(20240115))
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[0x41:0x5B] = _BYTE_VALUE[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_LEFT, _RIGHT, _STIR = (np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, PIECE_BYTES + 1), _powers(_UNBASE, PIECE_BYTES + 1)


def stir(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values *= _STIR
    values ^= values >> np.uint64(29)
    return values


def small_batches(batches: Iterable[pa.RecordBatch], text: str | int = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that word arrays stay small."""
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0)
        group = np.cumsum(np.asarray(lengths, np.int64)) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


@dataclass
class Words:
    """Words of a batch in text order.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``buffer``) have one entry per
    word; the words of text ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    buffer: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def of(self, i: int) -> slice:
        return slice(self.bounds[i], self.bounds[i + 1])


def _piece_ends(data: np.ndarray, word_byte: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``PIECE_BYTES`` that end between words; longer where a word is longer."""
    start = 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~word_byte[data[start:end]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
            else:
                while end < len(data) and word_byte[data[end]]:
                    end += 1
        yield start, end
        start = end


def split_words(texts: Iterable[bytes | None], word_byte: np.ndarray = NOT_SPACE,
                fold_case: bool = False) -> Words:
    """Cut UTF-8 texts into words and hash each word; a null text has no words.

    ``word_byte`` tells for each byte value whether it belongs to words. With
    ``fold_case`` the letters A-Z hash like a-z.
    """
    parts = [text or b"" for text in texts]
    buffer = b"\n".join(parts)
    data = np.frombuffer(buffer, np.uint8)
    value = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    hashes, starts, ends = [], [], []
    for low, high in _piece_ends(data, word_byte):
        piece = data[low:high]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = word_byte[piece]
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        if not len(first):
            continue
        up, down = (_UP, _DOWN) if len(piece) <= PIECE_BYTES else (_powers(_BASE, len(piece)), _powers(_UNBASE, len(piece)))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(value[piece] * up[: len(piece)], out=total[1:])
        hashes.append(stir((total[last] - total[first]) * down[first]))
        starts.append(first + low)
        ends.append(last + low)
    join = lambda arrays, kind: np.concatenate(arrays) if arrays else np.zeros(0, kind)
    text_starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
    starts = join(starts, np.int64)
    return Words(buffer, join(hashes, np.uint64), starts, join(ends, np.int64), np.searchsorted(starts, text_starts))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words; empty for fewer words.

    Windows are doubled until two of them, overlapping if need be, cover ``size`` words.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    length = 1
    while length < size:
        step = min(length, size - length)
        hashes = stir(hashes[:-step] * _LEFT + hashes[step:] * _RIGHT)
        length += step
    return hashes


def text_hashes(words: Words, seed: int) -> np.ndarray:
    """One value for each text's whole sequence of words; two seeds together make 128 bits."""
    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    place = (np.arange(len(words.hashes)) - words.bounds[texts]).astype(np.uint64)
    total = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(stir(words.hashes + stir((place + np.uint64(seed)) * _LEFT)), out=total[1:])
    return stir(np.diff(total[words.bounds]) + np.diff(words.bounds).astype(np.uint64) * _RIGHT)
