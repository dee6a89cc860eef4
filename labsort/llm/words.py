"""Words of whole texts as numpy arrays, found and hashed for an Arrow batch at once.

A word is a maximal run of bytes that are not separators.  Its hash depends on
its bytes alone, so equal words have equal hashes in every task.  64-bit hashes
stand for words, lines and shingles throughout; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 21

_BYTE_CODES = np.random.default_rng(20240117).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """Some texts of a batch: their bytes in a row and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return running(flags)[self.offsets[1:]] - running(flags)[self.offsets[:-1]]


@dataclass
class Words:
    """Words in text order: hash, byte range, and the first word of each text (plus the end)."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        total = running(values)
        return total[self.first[1:]] - total[self.first[:-1]]


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each position, and of all at the end."""
    out = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=out[1:])
    return out


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a batch in runs of about ``size`` bytes (a longer text alone); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def edges(texts: Texts, separators: bytes = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts start and end, in text order."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~byte_set(separators)[texts.data]
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return start, end


def hashes(texts: Texts, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of each word; ``fold_case`` treats A-Z as a-z."""
    data = texts.data
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + CHUNK_BYTES)))
        out[at:to] = _hash_runs(codes[data[start[at] : end[to - 1]]], start[at:to] - start[at], end[at:to] - start[at])
        at = to
    return out


def split(texts: Texts, separators: bytes = WHITESPACE, fold_case: bool = False) -> Words:
    """Find and hash the words; ``fold_case`` treats A-Z as a-z."""
    start, end = edges(texts, separators)
    return Words(hashes(texts, start, end, fold_case), start, end, np.searchsorted(start, texts.offsets))


def _hash_runs(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each run of codes, from its first code on."""
    length = end - start
    powers = np.full(int(length.max()) + 1, _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    gap = np.append(start[1:], len(codes)) - end
    place = np.arange(len(codes)) - np.repeat(start, length + gap)
    inside = place < np.repeat(length, length + gap)
    terms = np.where(inside, codes * powers[np.where(inside, place, 0)], np.uint64(0))
    return mix(np.add.reduceat(terms, start))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width``-word window and the index of its first word."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + words.hash[k : k + n]
    left = np.repeat(words.first[1:], words.counts())[:n] - np.arange(n)
    at = np.flatnonzero(left >= width)
    return mix(total[at]), at
