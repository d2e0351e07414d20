"""Text columns as numpy arrays of UTF-8 bytes, so per-byte work needs no Python loop.

Tasks receive Arrow batches and walk them in blocks of about a megabyte, which
bounds a task's memory whatever the batch holds (one longer text makes one
longer block).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# An odd multiplier and its inverse modulo 2^64, for polynomial hashes of byte ranges.
BASE = 0x9E3779B97F4A7C15 | 3
INVERSE = pow(BASE, -1, 1 << 64)


def byte_class(members: bytes) -> np.ndarray:
    """Boolean table over the 256 byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


BLANK = byte_class(b" \t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Letters as far as bytes tell: a-z, A-Z and every byte of a non-ASCII character.
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True


@dataclass
class Block:
    """Consecutive rows of a batch with their texts' bytes laid end to end."""

    rows: pa.RecordBatch
    data: np.ndarray      # uint8
    offsets: np.ndarray   # int64, one more than rows; text i is data[offsets[i]:offsets[i + 1]]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of a batch stream; null texts become empty."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(column))
            yield Block(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


@dataclass
class Spans:
    """Words of a block in order; word k of text i has of_text[i] <= k < of_text[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    of_text: np.ndarray


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Spans:
    """Maximal runs of bytes in the class ``inside`` that do not cross texts."""
    member = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = member[1:] != member[:-1]
    if len(data):
        edge[offsets] = True
    begins = edge[:-1] & member
    ends = edge[1:] & member
    start = np.flatnonzero(begins)
    return Spans(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _capacity(n: int) -> int:
    return max(2 * BLOCK_BYTES, 1 << int(n).bit_length())


class RangeHashes:
    """Hashes of any byte range of a block from one prefix sum (polynomial modulo 2^64)."""

    def __init__(self, data: np.ndarray):
        size = _capacity(len(data) + 1)
        self.prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[:len(data)], out=self.prefix[1:])
        self.unshift = _powers(INVERSE, size)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.unshift[start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def sum_by_text(values: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Sum of each text's values (rows of ``values``), zero for texts without any."""
    total = np.zeros((len(of_text) - 1,) + values.shape[1:], dtype=np.float64)
    some = of_text[1:] > of_text[:-1]
    if some.any():
        total[some] = np.add.reduceat(values, of_text[:-1][some], axis=0, dtype=np.float64)
    return total
