"""Words of a block of texts as numbers, and texts put together from chosen words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from emporium.llm.text_blocks import WHITE_SPACE, TextBlock, scrambled

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_numbers(data: np.ndarray, start: np.ndarray, end: np.ndarray, separator: np.ndarray = WHITE_SPACE) -> pa.DictionaryArray:
    """Every word as its place in a dictionary of the different words, compared byte by byte.

    `start` and `end` are those of all words in `data`, in order.
    """
    letters = data[~separator[data]]
    offsets = np.zeros(len(start) + 1, np.int32)
    np.cumsum(end - start, out=offsets[1:])
    return pa.Array.from_buffers(
        pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    ).dictionary_encode()


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences made of two parts; the order of the parts counts."""
    return scrambled(left[: len(right)] * _FACTOR + right)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from every place on; none where fewer are left."""
    found, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            found = power if found is None else joined_hashes(found, power[done:])
            done += size
        size *= 2
        if size > length:
            return found
        power = joined_hashes(power, power[size // 2 :])


def joined_words(block: TextBlock, start: np.ndarray, end: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's words for which `keep` is true, joined by one space.

    `first` has the number of each text's first word, as `word_ranges` returns it.
    """
    kept = np.flatnonzero(keep)
    last = np.searchsorted(kept, first[1:]) - 1
    followed = np.ones(len(kept), np.int64)
    followed[last[last >= np.searchsorted(kept, first[:-1])]] = 0  # no space after a text's last word
    edges = np.zeros(len(block.data) + 2, np.int8)
    edges[start[kept]] = 1
    edges[end[kept] + followed] -= 1
    taken = np.cumsum(edges[:-2], dtype=np.int8).astype(bool)
    letters = block.data[taken]
    letters[WHITE_SPACE[letters]] = 32
    sizes = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(taken, out=sizes[1:])
    offsets = sizes[block.bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), block.n_texts, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
