"""Counts of phrases of up to three words in a HAT-trie of bounded size.

A phrase is a path of word numbers, packed into one 64-bit key whose order is
that of the paths.  Below a shallow trie, hash containers hold the counts.  A
container starts out with all phrases; a full one bursts into two where the
word nearest to its middle begins, so that frequent words come to own
containers, and then their most frequent second words.

When too much is held, whole subtrees leave as sorted runs of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BITS = 21
MOST_WORDS = (1 << ID_BITS) - 2
LARGEST_TABLE = 1 << 17
_MASK = (1 << ID_BITS) - 1


class HashContainer:
    """Open-addressing table of keys (0: free) and their counts."""

    def __init__(self, slots: int = 1 << 10) -> None:
        self.keys, self.counts, self.used = np.zeros(slots, np.int64), np.zeros(slots, np.int64), 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of different keys; the table must have room for them."""
        mask = len(self.keys) - 1
        slot = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) & mask
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]  # of several keys for one slot, the last stays
            own = self.keys[slot] == keys
            self.counts[slot[own]] += counts[own]
            self.used += int(np.count_nonzero(free & own))
            keys, counts, slot = keys[~own], counts[~own], (slot[~own] + 1) & mask

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in order, with their counts."""
        full = np.flatnonzero(self.keys)
        full = full[np.argsort(self.keys[full])]
        return self.keys[full], self.counts[full]


class PhraseTrie:
    """Containers by the first path that each may hold."""

    def __init__(self) -> None:
        self.starts, self.containers = [0], [HashContainer()]

    @property
    def size(self) -> int:
        return sum(c.used for c in self.containers)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of different keys in order."""
        cuts = [*np.searchsorted(keys, self.starts).tolist(), len(keys)]
        for i in range(len(self.starts) - 1, -1, -1):  # from the end, as bursts add containers behind
            if cuts[i] < cuts[i + 1]:
                self._put(i, keys[cuts[i] : cuts[i + 1]], counts[cuts[i] : cuts[i + 1]])

    def _put(self, i: int, keys: np.ndarray, counts: np.ndarray) -> None:
        held = self.containers[i]
        if 2 * (held.used + len(keys)) <= len(held.keys):
            held.add(keys, counts)
            return
        old_keys, old_counts = held.entries()
        both, at = np.unique(np.concatenate([old_keys, keys]), return_inverse=True)
        sums = np.zeros(len(both), np.int64)
        sums[at[: len(old_keys)]] = old_counts
        sums[at[len(old_keys) :]] += counts
        parts = self._burst(self.starts[i], both, sums)
        self.starts[i : i + 1] = [start for start, _ in parts]
        self.containers[i : i + 1] = [container for _, container in parts]

    def _burst(self, start: int, keys: np.ndarray, counts: np.ndarray) -> list[tuple[int, HashContainer]]:
        """As few containers as have room for the keys, each with the first path that it may hold."""
        if 2 * len(keys) <= LARGEST_TABLE:
            container = HashContainer(1 << (4 * len(keys)).bit_length())
            container.add(keys, counts)
            return [(start, container)]
        at, middle = self._middle(keys)
        return self._burst(start, keys[:at], counts[:at]) + self._burst(middle, keys[at:], counts[at:])

    @staticmethod
    def _middle(keys: np.ndarray) -> tuple[int, int]:
        """Where the first word nearest to the middle begins, or if one word has most keys, the second or third."""
        for shift in (2 * ID_BITS, ID_BITS, 0):
            words = keys >> shift
            begins = np.flatnonzero(words[1:] != words[:-1]) + 1
            if len(begins):
                at = int(begins[np.argmin(np.abs(begins - len(keys) // 2))])
                if shift == 0 or min(at, len(keys) - at) >= len(keys) // 8:
                    break
        return at, int(words[at] << shift)

    def take_largest(self, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empty the fullest containers, until `share` of all entries has left."""
        left = share * self.size
        for i in sorted(range(len(self.containers)), key=lambda i: -self.containers[i].used):
            if left <= 0:
                return
            left -= self.containers[i].used
            yield self.containers[i].entries()
            self.containers[i] = HashContainer()


class Vocabulary:
    """Numbers from 1 on for the words seen so far."""

    def __init__(self) -> None:
        self._numbers: dict[bytes, int] = {}

    def __len__(self) -> int:
        return len(self._numbers)

    def numbers(self, words: pa.DictionaryArray) -> np.ndarray:
        known = self._numbers
        own = [known.setdefault(w, len(known) + 1) for w in words.dictionary.to_pylist()]
        return np.array(own, np.int64)[words.indices.to_numpy(zero_copy_only=False)] if own else np.zeros(0, np.int64)

    def in_order(self) -> tuple[pa.Array, np.ndarray]:
        """The words sorted by their bytes, and for each number the place of its word there, from 1 on."""
        words = pa.array(self._numbers, pa.binary())
        order = pc.sort_indices(words)
        rank = np.zeros(len(words) + 1, np.int64)
        rank[1 + order.to_numpy()] = np.arange(1, len(words) + 1)
        return words.take(order), rank


def packed(first: np.ndarray, second: np.ndarray | int = 0, third: np.ndarray | int = 0) -> np.ndarray:
    return (first << (2 * ID_BITS)) | (second << ID_BITS) | third


def unpacked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return keys >> (2 * ID_BITS), (keys >> ID_BITS) & _MASK, keys & _MASK
