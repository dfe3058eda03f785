"""Words of many texts at once, as positions and hashes in arrays.

A batch of texts is treated as one byte string.  Hashes of words and of runs of
words come from prefix sums, so the cost per byte is the same for short, long
and repetitive texts, and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
#: Texts are taken together up to about this many bytes; a longer text is taken alone.
BLOCK_BYTES = 1 << 16


def byte_table(separators: bytes) -> np.ndarray:
    """256 entries: 0 for separators, else the byte plus one, A-Z as a-z."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words are runs of letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) <= n:
        size = max(n, BLOCK_BYTES + 4096)
        _POWERS["up"], _POWERS["down"] = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Words of some consecutive texts."""

    data: np.ndarray  # the texts' bytes
    start: np.ndarray  # of each word, in bytes
    end: np.ndarray
    hash: np.ndarray  # of each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    rows: range  # the texts' places in the batch

    def text(self, first: int, last: int) -> str:
        """Words `first` up to `last`, lower-cased (A-Z), with single spaces."""
        words = (self.data[self.start[i]:self.end[i]].tobytes() for i in range(first, last))
        return b" ".join(words).lower().decode("utf-8", "replace")

    def runs(self, length: int) -> np.ndarray:
        """Hash of the run of `length` words from each word on, where it lies within one text; else 0."""
        n = len(self.hash)
        total = np.zeros(max(0, n - length + 1), np.uint64)
        for i in range(length):
            total = (total ^ (self.hash[i:n - length + 1 + i] >> np.uint64(29))) * _MIX + self.hash[i:n - length + 1 + i]
        out = np.zeros(n, np.uint64)
        out[:len(total)] = total | np.uint64(1)
        for i in range(1, length):  # the last words of a text begin no run
            ends = self.first[1:] - i
            out[ends[ends >= self.first[:-1]]] = 0
        return out


def word_blocks(texts: pa.Array, table: np.ndarray = ALPHANUMERIC) -> Iterator[Words]:
    """Words of a batch's texts, in blocks of about BLOCK_BYTES; null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield _words(data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row], range(row, upto), table)
        row = upto


def _words(data: np.ndarray, offsets: np.ndarray, rows: range, table: np.ndarray) -> Words:
    code = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = code > 0
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[1:-1][edge]  # a new text begins a new word
    ends[edge - 1] = inside[1:-1][edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code * up[:len(data)], out=sums[1:])
    value = (sums[end] - sums[start]) * down[start]
    value = (value ^ (value >> np.uint64(32))) * _MIX
    return Words(data, start, end, value ^ (value >> np.uint64(29)), np.searchsorted(start, offsets), rows)
