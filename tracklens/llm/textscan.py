"""Scan the UTF-8 bytes of whole text columns with numpy, without a Python object per word.

A text column arrives in Arrow batches.  ``text_blocks`` hands out its bytes in
groups of whole rows, and ``find_words`` returns the byte range and a 64-bit
hash of every word.  Memory stays within a small multiple of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C1B  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _SLICE + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), _SLICE + 1)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass
class TextBlock:
    """Whole texts ``first .. first + len(offsets) - 2`` of a column, back to back in ``data``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``block_bytes``; a longer text is a block of its own.  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Byte ranges, hashes and text numbers of all words of a block, in order; ``first[i]`` is text i's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(
    block: TextBlock, separator: np.ndarray = WHITE_SPACE, fold: np.ndarray | None = None, most_bytes: int | None = None,
    alone: np.ndarray | None = None,
) -> Words:
    """The maximal runs of bytes that are no separator, never across two texts.

    ``separator`` flags each of the 256 byte values; ``fold`` maps bytes before
    hashing, so that words equal after folding have equal hashes.  With
    ``most_bytes`` only the beginning of a longer word counts.  ``alone`` flags
    the first bytes of characters that are words of their own.
    """
    inside = np.empty(len(block.data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(separator[block.data], out=inside[1:-1])
    single = np.flatnonzero(alone[block.data]) if alone is not None else np.zeros(0, dtype=np.int64)
    after = single + np.where(block.data[single] >= 0xF0, 4, 3)
    for byte in range(4):
        inside[(single + 1 + byte)[single + byte < after]] = False
    edge = inside[1:] != inside[:-1]
    begins, stops = inside[1:] & edge, inside[:-1] & edge
    borders = block.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(block.data))]
    joined = borders[inside[borders] & inside[borders + 1]]  # a word that ends one text and one that begins the next
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    if len(single):
        starts, ends = np.sort(np.concatenate((starts, single))), np.sort(np.concatenate((ends, after)))
    if most_bytes:
        ends = np.minimum(ends, starts + most_bytes)
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    return Words(starts, ends, _hashes(block.data, starts, ends, values), np.searchsorted(starts, block.offsets))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges from running sums, taken slice by slice to bound memory."""
    low, high, scale = (np.zeros(len(starts), dtype=np.uint64) for _ in range(3))
    carry, power, inverse = 0, 1, 1
    sums = np.empty(_SLICE + 1, dtype=np.uint64)
    for at in range(0, len(data), _SLICE):
        part = data[at:at + _SLICE]
        n = len(part)
        terms = values[part]
        terms *= _POWERS[:n]
        if power != 1:
            terms *= np.uint64(power)
        sums[0] = 0
        np.cumsum(terms, out=sums[1:n + 1])
        sums[:n + 1] += np.uint64(carry)
        a, b = np.searchsorted(starts, [at, at + n])
        low[a:b] = sums[starts[a:b] - at]
        scale[a:b] = _INVERSES[starts[a:b] - at] * np.uint64(inverse)
        a, b = np.searchsorted(ends, [at + 1, at + n + 1])
        high[a:b] = sums[ends[a:b] - at]
        carry = int(sums[n])
        power = power * int(_POWERS[n]) & _MASK
        inverse = inverse * int(_INVERSES[n]) & _MASK
    return (high - low) * scale + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them identify sequences."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for every pair."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(lengths) else starts, lengths)
    return np.arange(total) + shift
