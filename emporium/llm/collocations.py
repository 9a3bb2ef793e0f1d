"""Phrases whose words occur together more often than apart, per language.

Texts are cut into pieces at punctuation and line ends, and every phrase of up
to three words within a piece is counted:

1. Each task counts its phrases in a HAT-trie (`phrase_trie`) per language.
   What exceeds `ENTRIES` leaves as sorted runs of text, cut at the same
   phrases in every task, so that a run holds neighbouring subtrees.
2. Runs of one range are merged and their counts added up.  Splitters are whole
   phrases, so the phrases after a very frequent word spread over many ranges;
   one phrase has one entry in a run, however frequent it is.
3. Phrases with at least `MIN_COUNT` occurrences are compared with their parts
   by joins.

A phrase of a occurrences that is cut into parts with l and r occurrences
scores floor(1,000,000 * a * a / (l * r)); its lowest cut counts.  A phrase that
mostly occurs inside a longer one is left out.

Nulls and odd input: a null text is empty, a null language is `und`; repeated
rows count as often as they are there, whatever their ids; an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.phrase_trie import ID_BITS, MOST_WORDS, PhraseTrie, Vocabulary, packed, unpacked
from emporium.llm.storage import settled
from emporium.llm.text_blocks import text_blocks, word_ranges
from emporium.llm.word_arrays import word_numbers

MIN_COUNT = 10
MOST_INSIDE_PERCENT = 50
ENTRIES = 1_500_000  # phrases that a task holds at once
RANGE_BYTES = 16 << 20
SAMPLE_DOCUMENTS = 1_000
BUCKETS = 64

_SPACE, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[9, 32]] = True
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class PhraseCounter:
    """Counts the phrases of a task, per language, and turns them into sorted runs."""

    def __init__(self, splitters: list[str]) -> None:
        self._splitters = [s.encode().split(b" ") for s in splitters]
        self._words, self._tries = Vocabulary(), {}

    def add(self, language: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Count the phrases of the texts; yields what has to leave meanwhile."""
        trie = self._tries.setdefault(language, PhraseTrie())
        for block in text_blocks(texts):
            data = _LOWER[block.data]
            block.data = data
            start, end, first = word_ranges(block, _SPACE | _BREAK)
            if len(start) == 0:
                continue
            if len(self._words) + len(start) > MOST_WORDS:
                yield from self.spilled(1.0)
                self._words = Vocabulary()
            one = self._words.numbers(word_numbers(data, start, end, _SPACE | _BREAK))
            breaks = np.zeros(len(data) + 1, np.int64)
            np.cumsum(_BREAK[data], out=breaks[1:])
            joined = breaks[start[1:]] == breaks[end[:-1]]
            edges = first[1:-1]
            joined[edges[(edges > 0) & (edges < len(start))] - 1] = False
            pairs = np.flatnonzero(joined)
            triples = np.flatnonzero(joined[1:] & joined[:-1])
            keys = np.concatenate([
                packed(one), packed(one[pairs], one[pairs + 1]), packed(one[triples], one[triples + 1], one[triples + 2]),
            ])
            trie.add(*np.unique(keys, return_counts=True))
            if sum(t.size for t in self._tries.values()) > ENTRIES:
                yield from self.spilled(0.5)

    def spilled(self, share: float) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the fullest subtrees, one per language and range."""
        words, rank = self._words.in_order()
        cuts = np.array([self._key_of(splitter, words) for splitter in self._splitters], np.int64)
        for language, trie in self._tries.items():
            for keys, counts in trie.take_largest(share):
                keys = packed(*(rank[part] for part in unpacked(keys)))
                order = np.argsort(keys)
                yield from self._runs(language, keys[order], counts[order], words, cuts)

    @staticmethod
    def _key_of(splitter: list[bytes], words: pa.Array) -> int:
        """Key of the first phrase that doesn't come before the splitter."""
        key = 0
        for i, word in enumerate(splitter):
            at = _first_not_before(words, word)
            key |= (at + 1) << ((2 - i) * ID_BITS)
            if at == len(words) or words[at].as_py() != word:
                break
        return key

    @staticmethod
    def _runs(language: str, keys: np.ndarray, counts: np.ndarray, words: pa.Array, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(keys) == 0:
            return
        parts = [words.take(pa.array(ids - 1, mask=ids == 0)) for ids in unpacked(keys)]
        phrases = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
        lines = pc.binary_join_element_wise(phrases, b"", b"\n")
        offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1]
        text = lines.buffers()[2]
        bounds = np.concatenate([[0], np.searchsorted(keys, cuts), [len(keys)]])
        present = np.flatnonzero(np.diff(bounds))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([language] * len(present), pa.string()), pa.array(present.astype(np.int32)),
                pa.array([text[offsets[bounds[i]] : offsets[bounds[i + 1]]].to_pybytes() for i in present], pa.binary()),
                pa.array([counts[bounds[i] : bounds[i + 1]].tobytes() for i in present], pa.binary()),
            ],
            ["lang", "range", "phrases", "counts"],
        )


def _first_not_before(words: pa.Array, word: bytes) -> int:
    low, high = 0, len(words)
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if words[middle].as_py() < word else (low, middle)
    return low


def _counted(batches: Iterator[pa.RecordBatch], splitters: list[str]) -> Iterator[pa.RecordBatch]:
    counter = PhraseCounter(splitters)
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        for i, language in enumerate(languages.dictionary.to_pylist()):
            yield from counter.add(language, batch.column("text").filter(pc.equal(languages.indices, i)))
    yield from counter.spilled(1.0)


def _merged_runs(table: pa.Table, min_count: int) -> pa.Table:
    """Frequent phrases of one range, and an empty phrase with the number of all words."""
    text = b"".join(table["phrases"].to_pylist())
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10).astype(np.int64) + 1
    offsets = np.concatenate([[0], ends])
    lines = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    spaces = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 32), offsets)
    n_words = int(counts[spaces[1:] == spaces[:-1]].sum())
    sums = pa.table({"line": lines, "n": counts}).group_by("line", use_threads=False).aggregate([("n", "sum")])
    sums = sums.filter(pc.greater_equal(sums["n_sum"], min_count))
    phrases = [line[:-1].decode() for line in sums["line"].to_pylist()]
    return pa.table({
        "lang": pa.array([table["lang"][0].as_py()] * (len(phrases) + 1), pa.string()),
        "phrase": pa.array([*phrases, ""], pa.string()), "n": pa.array([*sums["n_sum"].to_pylist(), n_words], pa.int64()),
    })


def _splitters(texts: DataFrame, range_bytes: int) -> list[str]:
    """Phrases that cut those of a bounded sample of texts into equal ranges."""
    n, n_bytes = texts.select(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(n, 1)), seed=1).select(F.lit("").alias("lang"), F.left("text", F.lit(1 << 13)).alias("text"))
    runs = [run for batch in sample.toArrow().to_batches() for run in _counted(iter([batch]), [])]
    phrases = sorted(line for run in runs for line in b"".join(run.column("phrases").to_pylist()).split(b"\n")[:-1])
    ranges = min(max(64, 4 * n_bytes // range_bytes), len(phrases))
    return sorted({phrases[i * len(phrases) // ranges].decode() for i in range(1, ranges)}, key=lambda p: p.encode().split(b" "))


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(lang, phrase, n) of all phrases of one to three words that occur `min_count` times or more.

    An empty phrase has the number of all words of its language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    splitters = _splitters(texts, range_bytes)
    found = settled(
        texts.mapInArrow(lambda batches: _counted(batches, splitters), "lang string, range int, phrases binary, counts binary")
        .groupBy("lang", "range")
        .applyInArrow(lambda table: _merged_runs(table, min_count), "lang string, phrase string, n bigint")
    )
    words = found.where("phrase = ''").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.where("phrase != ''").union(words)


def collocations(documents: DataFrame, most: int, min_count: int = MIN_COUNT, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The `most` best phrases of two and three words per language.

    Columns: lang, rank, phrase, its count `a`, the counts `l` and `r` of its
    two parts, the number `n` of words of the language, and the score.
    """
    counts = phrase_counts(documents, min_count, range_bytes)
    cuts = (
        counts.withColumn("words", F.split("phrase", " "))
        .where("size(words) > 1")
        .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
        .withColumn("left", F.expr("array_join(slice(words, 1, k), ' ')"))
        .withColumn("right", F.expr("array_join(slice(words, k + 1, size(words) - k), ' ')"))
    )
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    exact = lambda name: f"CAST({name} AS DECIMAL(18, 0))"
    scored = settled(
        cuts.join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr(f"1000000 * ({exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})"))
    )
    longer = scored.where("size(words) > 2")
    inside = longer.where(f"100 * a >= {MOST_INSIDE_PERCENT} * l").select("lang", F.col("left").alias("phrase")).union(
        longer.where(f"100 * a >= {MOST_INSIDE_PERCENT} * r").select("lang", F.col("right").alias("phrase"))
    )
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = lowest.join(inside, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))  # the best of a large language are found in parallel
    for keys in (["lang", bucket], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    n = counts.where("phrase = ''").select("lang", "n")
    return best.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
