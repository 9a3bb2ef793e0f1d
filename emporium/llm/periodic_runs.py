"""Find stretches of text that repeat themselves, and keep one period of each.

A run is a stretch of consecutive words with smallest period q (words q apart
are the same) that no neighbouring word extends.  Runs of at least
`MIN_REPEATS` periods and `MIN_WORDS` words count.

The suffixes of a text are sorted.  Neighbours in that order are united by
decreasing length of their common prefix, as Kruskal's algorithm takes edges,
so that at every length each class holds the places that share a prefix of at
least that length, in text order.  Places p apart that become neighbours in
their class while they share p words or more begin a stretch of period p; had
it a smaller period, a place between them would be in the class already.  A
short class is always put into the longer one, so places move few times.

Only texts that repeat some `SHORTEST` words are sorted, as no run is without.

Nulls and odd input: a null text is empty; texts without words or runs have
none; every row stands for itself, whatever its id; an empty table gives no
rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.text_blocks import TextBlock, text_blocks, word_ranges
from emporium.llm.word_arrays import joined_words, sequence_hashes, word_numbers

MIN_REPEATS, MIN_WORDS = 4, 6
SHORTEST = 5  # words that the first two periods of any run share
RUNS = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _repetitive(words: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Which texts hold some `SHORTEST` words twice."""
    if len(words) < SHORTEST:
        return np.zeros(n_texts, bool)
    own = words.astype(np.uint64) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = sequence_hashes(own, SHORTEST)
    order = np.argsort(hashes)
    again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    found = np.zeros(n_texts, bool)
    found[text[again]] = True
    return found


class SortedSuffixes:
    """Suffixes of several texts, each text by itself, sorted by doubling the compared length.

    `ranks[k]` orders the places by their first 2^k words; equal ranks mean
    equal words.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray, text_end: np.ndarray) -> None:
        n = len(words)
        order = np.lexsort((words, text))
        new = np.ones(n, bool)
        new[1:] = (words[order[1:]] != words[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        self.ranks, self.text_end = [rank], text_end
        open_, step = self._tied(rank, np.arange(n)), 1
        while len(open_):
            after = open_ + step
            more = np.where(after < text_end[open_], rank[np.minimum(after, n - 1)] + 1, 0)
            key = (rank[open_] << 32) | more
            order = np.argsort(key)
            open_, key = open_[order], key[order]
            new, group = np.ones(len(key), bool), np.ones(len(key), bool)
            new[1:], group[1:] = key[1:] != key[:-1], (key[1:] >> 32) != (key[:-1] >> 32)
            at = np.arange(len(key))
            first = at[new][np.cumsum(new) - 1] - at[group][np.cumsum(group) - 1]
            rank = rank.copy()
            rank[open_] += first
            self.ranks.append(rank)
            open_, step = self._tied(rank, open_), 2 * step
        self.order = np.empty(n, np.int64)
        self.order[rank] = np.arange(n)

    @staticmethod
    def _tied(rank: np.ndarray, places: np.ndarray) -> np.ndarray:
        return places[np.bincount(rank[places])[rank[places]] > 1]

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words two different places share from there on."""
        shared = np.zeros(len(left), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            a, b = left + shared, right + shared
            inside = np.maximum(a, b) < np.minimum(self.text_end[left], self.text_end[right])
            rank = self.ranks[k]
            same = inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])
            shared[same] += 1 << k
        return shared


def _neighbours_by_prefix(left: list[int], right: list[int], shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(place, next place, shared words) of places that become neighbours in a class; pairs come by falling `shared`."""
    classes: dict[int, list[int]] = {}
    for a, b, length in zip(left, right, shared, strict=True):
        one, two = classes.get(a) or [a], classes.get(b) or [b]
        if len(one) < len(two):
            one, two = two, one
        before = len(one)
        if two[0] > one[-1]:
            yield one[-1], two[0], length
            one += two
        elif before <= 8 * len(two):
            moved = set(two)
            one += two
            one.sort()
            for x, y in zip(one, one[1:], strict=False):
                if (x in moved) != (y in moved):
                    yield x, y, length
        else:
            for x in two:
                one.insert(bisect_left(one, x), x)
            moved = set(two)
            for x in two:
                at = bisect_left(one, x)
                if at and one[at - 1] not in moved:
                    yield one[at - 1], x, length
                if at + 1 < len(one) and one[at + 1] not in moved:
                    yield x, one[at + 1], length
        if before == 1:
            classes[a] = classes[b] = one
        else:
            for x in two:
                classes[x] = one


def find_runs(words: np.ndarray, text: np.ndarray, text_end: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in order, places counted over all texts.

    `text` numbers the text of every word, `text_end` is where that text ends.
    """
    if len(words) < MIN_WORDS:
        return np.zeros((0, 3), np.int64)
    suffixes = SortedSuffixes(words, text, text_end)
    left, right = suffixes.order[:-1], suffixes.order[1:]
    same = text[left] == text[right]
    left, right = left[same], right[same]
    shared = suffixes.common(left, right)
    near = np.flatnonzero(shared >= SHORTEST)
    near = near[np.argsort(-shared[near], kind="stable")]
    seeds = [
        (x, y - x, n)
        for x, y, n in _neighbours_by_prefix(left[near].tolist(), right[near].tolist(), shared[near].tolist())
        if n >= (MIN_REPEATS - 1) * (y - x) and n + y - x >= MIN_WORDS
    ]
    start, period, shared = np.array(seeds, np.int64).reshape(-1, 3).T
    before = np.maximum(start - 1, 0)
    begins = (start == 0) | (text[before] != text[start]) | (words[before] != words[before + period])
    runs = np.stack([start, shared + period, period], axis=1)[begins]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(block: TextBlock) -> pa.RecordBatch:
    start, end, first = word_ranges(block)
    sizes = np.diff(first)
    text = np.repeat(np.arange(block.n_texts), sizes)
    words = word_numbers(block.data, start, end).indices.to_numpy(zero_copy_only=False)
    chosen = np.flatnonzero(_repetitive(words, text, block.n_texts)[text])
    own_end = np.cumsum(np.bincount(text[chosen], minlength=block.n_texts))
    runs = find_runs(words[chosen], text[chosen], own_end[text[chosen]])
    runs[:, 0] = chosen[runs[:, 0]]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(edges, runs[:, 0] + runs[:, 1], 1)
    collapsed = joined_words(block, start, end, first, np.cumsum(edges[:-1]) == 0)
    own = text[runs[:, 0]]
    fields = [pa.array(runs[:, 0] - first[own]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    bounds = np.zeros(block.n_texts + 1, np.int32)
    np.cumsum(np.bincount(own, minlength=block.n_texts), out=bounds[1:])
    found = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.RecordBatch.from_arrays([pa.array(sizes), found, collapsed], ["n_words", "runs", "collapsed"])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            found = _described(block)
            ids = batch.column("doc_id").slice(block.first, block.n_texts)
            yield pa.RecordBatch.from_arrays([ids, *found.columns], ["doc_id", *found.schema.names])


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """doc_id, `n_words`, the `runs` by start and period, and the text `collapsed` to one period of each run.

    Places and lengths are in words, numbered from 0.  The collapsed text has
    its words joined by one space.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_found, RUNS)
