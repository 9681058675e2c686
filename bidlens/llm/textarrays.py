"""Texts as flat byte arrays, so that tasks can work on whole batches with numpy.

Words are the runs of bytes between whitespace. They are named by a 64-bit
hash, computed for all words of a block at once from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000

#: Values hashed from one running sum. The powers for so many stay in memory.
STRETCH = 250_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Texts:
    """Consecutive texts of a batch: ``data[bounds[i]:bounds[i + 1]]`` is text i."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Where the words of a block start and end, and the text each belongs to."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in blocks; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def find_words(texts: Texts) -> Words:
    space = SPACE[texts.data]
    before = np.concatenate(([True], space[:-1])) if len(space) else space.copy()
    after = np.concatenate((space[1:], [True])) if len(space) else space.copy()
    edges = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(space))]
    before[edges] = True
    after[edges - 1] = True
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(~space & after) + 1
    return Words(start, end, np.searchsorted(texts.bounds, start, "right") - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(8)
def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def sequence_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``; starts and ends ascend. The hash
    depends on the values alone, so long inputs are worked on in stretches."""
    cuts = np.searchsorted(start, np.arange(0, len(values) + 1, STRETCH)).tolist() + [len(start)]
    out = np.zeros(len(start), np.uint64)
    for i, j in zip(cuts, cuts[1:]):
        if j > i:
            first, last = start[i], end[j - 1]
            out[i:j] = hashes_in_stretch(values[first:last], start[i:j] - first, end[i:j] - first)
    return out


def hashes_in_stretch(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``sequence_hashes`` from one running sum over ``values``."""
    room = 1 << len(values).bit_length()  # few different lengths, so that the powers are kept
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, room)[: len(values)], out=sums[1:])
    shift = powers(BASE_INVERSE, room)
    return mix((sums[end] - sums[start]) * shift[start] + (end - start).astype(np.uint64))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes ``data[start:end]``."""
    return sequence_hashes(BYTE_VALUE[data], start, end)


def gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indexes start[0], start[0]+1, ... of all ranges, end to end."""
    total = int(length.sum())
    jump = np.repeat(start - np.concatenate(([0], np.cumsum(length)[:-1])), length) if total else np.zeros(0, np.int64)
    return np.arange(total) + jump
