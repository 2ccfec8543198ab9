"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a maximal run of word bytes inside one text; which bytes count, and how upper-case
letters are folded, is a 256-entry table. Equal words always have equal hashes; different words
differ but for the usual 2**-64 chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text hashed at once; a longer single text is still hashed whole.
SLICE_BYTES = 1 << 19


def byte_table(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """For each byte the value it is hashed as; 0 marks a separator."""
    table = np.arange(256, dtype=np.uint16) + 1
    if fold_case:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """Hashes of all words of a column, and `bounds`: text i has words bounds[i] to bounds[i+1].

    `start` and `end` are byte positions of each word in `data`, the texts' joined UTF-8 bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_index(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def place(self) -> np.ndarray:
        """For each word its 0-based position in its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if n > len(_powers.get("up", ())):
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        for name, step in (("up", BASE), ("down", inverse)):
            factors = np.full(n, step, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def hash_words(column: pa.Array, table: np.ndarray) -> Words:
    """All words of a string column; a null text has none."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    values = table[data]
    inside = values != 0
    joined = np.zeros(len(data) + 1, bool)  # whether byte i and the byte before it are of one word
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    start = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * up[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def prefix_hashes(words: Words, table: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each word's first `size` bytes; a shorter word counts whole."""
    h = np.zeros(len(words.hashes), np.uint64)
    for k in range(size):
        at = words.start + k
        h = h * BASE + np.where(at < words.end, table[words.data[np.minimum(at, len(words.data) - 1)]], 0)
    return mix(h)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words of one text, and the index of each one's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * BASE + words.hashes[k : k + n]
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n] - size
    first = np.flatnonzero(np.arange(n) <= last)
    return mix(h[first]), first


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of `text`, so that memory stays bounded."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)
