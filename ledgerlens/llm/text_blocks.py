"""Whole texts as flat arrays: blocks of an Arrow text column, their words and
64-bit hashes of any span of them.

The operators of this package work on millions of words per task. A block holds
the bytes of several documents one after the other, so that splitting into
words and hashing cost a few array operations per block instead of a Python
call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 500_000
#: The white space that separates words: blank, and tab to carriage return.
WORD_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A-Z to a-z, every other byte as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: One random odd number for each code point; bytes use the first 256.
_UNITS = np.random.default_rng(20240229).integers(1, 2**63, 0x110000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Block:
    """Rows first..last-1 of a batch. Document i of them is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def documents_of(self, positions: np.ndarray) -> np.ndarray:
        """The document, counted within the block, that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks of about `limit` bytes; NULL counts as an
    empty text, and a longer text makes a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield Block(first, last, data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def texts_of(block: Block) -> list[str]:
    return [block.text(i).decode("utf-8", "replace") for i in range(block.last - block.first)]


def code_points(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts as one string, its code points, and where each text begins
    (with the end of the last)."""
    joined = "".join(texts)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return joined, np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), offsets


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash's base to the powers 0..n-1, and their inverses modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value's information over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHashes:
    """Hashes of any spans of an array of bytes or code points, each in constant
    time: equal spans have equal hashes wherever they stand."""

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _powers_to(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_UNITS[codes] * power[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words, runs of anything but white space; no word
    crosses documents."""
    n = len(block.data)
    word = np.zeros(n + 2, bool)
    np.logical_not(WORD_SPACE[block.data], out=word[1:-1])
    cut = np.zeros(n + 1, bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    return starts, ends
