"""Remove words of passages that a document with a smaller id already has.

A word goes if some `WINDOW` consecutive words around it also start in a
document with a smaller id.  Instead of every window, only short anchors are
compared first: the `ANCHOR` words from those places whose number modulo
`PERIOD` is in `COVER`.  That set is a difference cover: whatever the distance
between two places, some step of less than `PERIOD` words leads from both to
places in the set.  Two equal windows therefore hold an equal anchor at the
same place within them, wherever they stand in their documents.

1. Anchors that start in two documents or more are found by an aggregation.
2. Each text gets the places of its shared anchors, and extends them: the
   windows around them are hashed, and the smallest document of each window is
   found in the same way.
3. Windows of later documents are cut out.

Both aggregations combine in the tasks that read the texts, so a passage in
every third document sends one row a task for each of its windows, and the
joins that bring results back to the texts may be split by adaptive execution.
Comparisons use 64-bit hashes of the words.

Nulls and odd input: a null text is empty; texts shorter than a window lose
nothing; rows with equal doc_id don't remove each other's words, and a null
doc_id counts as the largest; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import settled
from emporium.llm.text_blocks import RangeHasher, TextBlock, merged, text_blocks, word_ranges
from emporium.llm.word_arrays import joined_words, sequence_hashes

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1
_LAST_ID = (1 << 63) - 1
_TEXT = ["doc_id", "text_key"]

Places = Callable[[TextBlock, np.ndarray, pa.Array], np.ndarray]


def _spread(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """`n` places in a row from each start on."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


def _hashed(length: int, chosen: Places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of `length` words at the places that `chosen` names; a text has no hash where fewer are left."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
            for block in text_blocks(batch.column("text")):
                start, end, first = word_ranges(block)
                if len(start) < length:
                    continue
                hashes = sequence_hashes(RangeHasher(block.data).of(start, end), length)
                at = chosen(block, first, batch.column("places") if "places" in batch.schema.names else None)
                text = np.searchsorted(first, at, "right") - 1
                whole = at + length <= first[text + 1]
                at, text = at[whole], text[whole]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[at].view(np.int64)), pa.array(ids[block.first + text]),
                        pa.array(keys[block.first + text]), pa.array((at - first[text]).astype(np.int32)),
                    ],
                    ["hash", *_TEXT, "place"],
                )

    return rows


def _cover_places(block: TextBlock, first: np.ndarray, _: pa.Array) -> np.ndarray:
    number = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    return np.flatnonzero(np.isin(number % PERIOD, COVER))


def _around_anchors(block: TextBlock, first: np.ndarray, places: pa.Array) -> np.ndarray:
    """First words of all windows that hold one of the anchors whose places come with each text."""
    own = places.slice(block.first, block.n_texts)
    text = np.repeat(np.arange(block.n_texts), np.diff(own.offsets.to_numpy()))
    anchor = first[text] + own.flatten().to_numpy()
    low = np.maximum(anchor - (WINDOW - ANCHOR), first[text])
    return merged(int(first[-1]), _spread(low, anchor - low + 1))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = batch.column("places")
        for block in text_blocks(batch.column("text")):
            start, end, first = word_ranges(block)
            own = places.slice(block.first, block.n_texts)
            text = np.repeat(np.arange(block.n_texts), np.diff(own.offsets.to_numpy()))
            window = first[text] + own.flatten().to_numpy()
            edges = np.zeros(len(start) + 1, np.int64)
            np.add.at(edges, window, 1)
            np.subtract.at(edges, window + WINDOW, 1)
            gone = np.cumsum(edges[:-1]) > 0
            before = np.concatenate([[0], np.cumsum(gone)])
            ids = batch.column("doc_id").slice(block.first, block.n_texts)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(first)), pa.array(np.diff(before[first])), joined_words(block, start, end, first, ~gone)],
                ["doc_id", "n_words", "n_removed", "kept"],
            )


_HASHES = "hash bigint, doc_id bigint, text_key bigint, place int"


def _places_by_text(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_TEXT).agg(F.sort_array(F.collect_set("place")).alias("places"))


def remove_shared_windows(documents: DataFrame) -> DataFrame:
    """doc_id, `n_words`, `n_removed`, and the `kept` words of every document, joined by one space."""
    texts = documents.select(
        F.coalesce("doc_id", F.lit(_LAST_ID)).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_key", F.xxhash64("text"))
    span = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]

    anchors = texts.mapInArrow(_hashed(ANCHOR, _cover_places), _HASHES)
    shared = settled(anchors.groupBy("hash").agg(*span).where("first < last").select("hash"))
    places = settled(_places_by_text(anchors.join(shared, "hash", "left_semi")))

    windows = texts.join(places, _TEXT).select(*_TEXT, "text", "places").mapInArrow(_hashed(WINDOW, _around_anchors), _HASHES)
    firsts = settled(windows.groupBy("hash").agg(*span).where("first < last").select("hash", "first"))
    repeated = settled(_places_by_text(windows.join(firsts, "hash").where("doc_id > first")))

    none = F.array().cast("array<int>")
    return (
        texts.join(repeated, _TEXT, "left")
        .select(F.when(F.col("doc_id") < _LAST_ID, F.col("doc_id")).alias("doc_id"), "text", F.coalesce("places", none).alias("places"))
        .mapInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
    )
