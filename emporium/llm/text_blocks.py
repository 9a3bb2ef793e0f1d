"""Vectorised access to the words of many texts at once.

Arrow hands a task the UTF-8 bytes of a batch of texts as one buffer.  The
helpers here find words in that buffer with numpy and give every byte range a
64-bit hash, so that operators count and compare words without a Python loop
per word.  A word is a run of bytes other than space and the control
characters 9 to 13; white space never occurs inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class TextBlock:
    """Texts `first` to `first + len(bounds) - 2` of a batch, end to end in `data`."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column of texts (null: empty) into blocks of whole texts.

    A block holds at most `block_bytes`, or one longer text.
    """
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_ranges(block: TextBlock, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per text the number of its first word.

    The third array has one entry more than there are texts.
    """
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~separator[block.data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = block.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(block.data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, block.bounds)


class _Powers:
    """Powers of the hash multiplier and of its inverse, modulo 2^64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def ensure(self, n: int) -> None:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            for name, factor in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class RangeHasher:
    """Hashes of byte ranges: equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        _POWERS.ensure(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _POWERS.up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scrambled((self._sums[end] - self._sums[start]) * _POWERS.down[start])


def merged(size: int, *places: np.ndarray) -> np.ndarray:
    """All of the places, each from 0 to `size`, once and in order."""
    marked = np.zeros(size + 1, bool)
    for each in places:
        marked[each] = True
    return np.flatnonzero(marked)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` between consecutive bounds (0 where they coincide)."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
