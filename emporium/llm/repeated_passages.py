"""Remove passages that a document with a smaller id already has.

A byte goes if some string of `LENGTH` bytes around it also starts in a
document with a smaller id.  Sorting the suffix at every byte of a corpus would
move fifty times its size, so only a sample of suffixes is sorted: in every
window of `LENGTH` bytes, the suffix whose first `PREFIX` bytes hash lowest.
That choice depends on the window's bytes alone, so equal windows choose
suffixes that start alike, and no repeat is missed.

Windows in a row mostly choose the same suffix; they form one run.  Sampled
splitters divide the suffixes by their leading bytes into ranges, each range is
sorted by one task, and runs with equal prefixes become neighbours:

* equal runs are repeats as a whole, of the smallest document among them;
* runs that share only the prefix may still share some windows, as happens at
  both ends of a repeated passage.  Their windows are compared one by one in a
  second, much smaller, pass.

A passage that many documents share would bring all its copies to one task.
Prefixes that are common in the sample are therefore dealt by the whole run or
window: each task keeps only the smallest document's copies for comparison, as
all others are repeats of that one already, and these are dealt by text.

Comparisons use 64-bit hashes of the bytes.

Nulls and odd input: a null text is empty; texts shorter than a window lose
nothing; rows with equal doc_id don't remove each other's text, and a null
doc_id counts as the largest; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import settled
from emporium.llm.text_blocks import TextBlock, text_blocks

PREFIX, LENGTH = 25, 50
RANGE_BYTES = 16 << 20
SAMPLE_DOCUMENTS = 2_000
ROWS_AT_ONCE = 400_000
COMMON = 8  # copies in the sample that a common prefix has at least
_LAST_ID = (1 << 63) - 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUN = np.dtype([("prefix", "u8"), ("run", "u8"), ("doc", "i8"), ("text", "i8"), ("first", "i4"), ("n", "i4")])


def _longer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings made of two parts."""
    both = left[: len(right)] * _FACTOR + right
    return both ^ (both >> np.uint64(30))


def _window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the `PREFIX` bytes, and of the `LENGTH` bytes, from every place on."""
    one = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    one ^= one >> np.uint64(32)
    two = _longer(one, one[1:])
    four = _longer(two, two[2:])
    eight = _longer(four, four[4:])
    sixteen = _longer(eight, eight[8:])
    prefix = _longer(_longer(sixteen, eight[16:]), one[24:])
    return prefix, _longer(prefix, prefix[PREFIX:])


def _runs(block: TextBlock) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same suffix: text, suffix, first window, number, prefix and run hashes.

    Equal runs in a row, as in a long line of dashes, count as one.
    """
    data, bounds = block.data, block.bounds
    long_enough = np.flatnonzero(np.diff(bounds) >= LENGTH)
    if len(long_enough) == 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    prefix, window = _window_hashes(data)
    low = (prefix & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(prefix), dtype=np.uint64)
    for step in (1, 2, 4, 8, LENGTH - PREFIX - 15):
        low = np.minimum(low[:-step], low[step:])
    suffix = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts, ends = bounds[long_enough], bounds[long_enough + 1] - LENGTH + 1
    new = np.ones(len(window) + 1, bool)
    new[1:-1] = suffix[1:] != suffix[:-1]
    new[starts] = new[ends] = True
    places = np.flatnonzero(new)
    first, after = places[:-1], places[1:]
    text = np.searchsorted(bounds, first, "right") - 1
    inside = first <= bounds[text + 1] - LENGTH
    first, after, text = first[inside], after[inside], text[inside]
    run = _longer(window[first], window[after - 1]) + (after - first).astype(np.uint64)
    start, n = prefix[suffix[first]], after - first
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != after[:-1]) | (start[1:] != start[:-1]) | (run[1:] != run[:-1]) | (n[1:] != n[:-1])
    n = np.add.reduceat(n, np.flatnonzero(new))
    return text[new], suffix[first[new]], first[new], n, start[new], run[new]


def _leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first eight bytes from each place on, as numbers in byte order."""
    value = np.zeros(len(at), np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | data[at + i]
    return value


def _range_of(leading: np.ndarray, tie: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Range of each suffix; leading bytes so common that they hold several splitters are dealt by hash."""
    low, high = np.searchsorted(splitters, leading, "left"), np.searchsorted(splitters, leading, "right")
    return (low + (tie % (high - low + 1).astype(np.uint64)).astype(np.int64)).astype(np.int32)


def _packed(ranges: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Rows of a structured array, one binary per range and field, in text order so that they compress."""
    order = np.argsort(ranges, kind="stable")
    present, first = np.unique(ranges[order], return_index=True)
    parts = np.split(rows[order], first[1:]) if len(present) else []
    fields = [pa.array([np.ascontiguousarray(p[name]).tobytes() for p in parts], pa.binary()) for name in rows.dtype.names]
    return pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), *fields], ["range", *rows.dtype.names])


def _dealt(ranges: np.ndarray, rows: np.ndarray, n_ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Give rows of common prefixes (range -1) their ranges.

    Copies of a smaller document's row here are repeats for sure: they get
    `~first` for `first` and go by text.  The others go by content.
    """
    common = np.flatnonzero(ranges < 0)
    if len(common):
        own = rows[common]
        content = own["run" if "run" in own.dtype.names else "window"]
        group = np.unique(content, return_inverse=True)[1]
        smallest = np.full(group.max() + 1, _LAST_ID)
        np.minimum.at(smallest, group, own["doc"])
        known = own["doc"] > smallest[group]
        own["first"][known] = ~own["first"][known]
        rows[common] = own
        ranges[common] = np.where(known, own["text"].astype(np.uint64), content) % np.uint64(n_ranges)
    return ranges, rows


def _known(rows: np.ndarray) -> np.ndarray:
    """Which rows are repeats for sure; their `first` is put right."""
    known = rows["first"] < 0
    rows["first"][known] = ~rows["first"][known]
    return known


def _packed_batches(parts: Iterator[tuple[np.ndarray, np.ndarray]], n_ranges: int) -> Iterator[pa.RecordBatch]:
    """Pack (ranges, rows) as soon as enough rows have come together, so that memory stays bounded."""
    ranges, found, n = [], [], 0
    for some_ranges, rows in parts:
        ranges.append(some_ranges)
        found.append(rows)
        n += len(rows)
        if n >= ROWS_AT_ONCE:
            yield _packed(*_dealt(np.concatenate(ranges), np.concatenate(found), n_ranges))
            ranges, found, n = [], [], 0
    if n:
        yield _packed(*_dealt(np.concatenate(ranges), np.concatenate(found), n_ranges))


def _unpacked(table: pa.Table, kind: np.dtype) -> np.ndarray:
    columns = {name: np.frombuffer(b"".join(table[name].to_pylist()), kind[name]) for name in kind.names}
    rows = np.empty(len(next(iter(columns.values()))), kind)
    for name, values in columns.items():
        rows[name] = values
    return rows


def _found(rows: np.ndarray, repeated: np.ndarray, unsure: np.ndarray) -> pa.Table:
    """Repeated and unsure runs: text, first window, number of windows, and for an unsure one its prefix's hash.

    Equal windows find each other by part of that hash.
    """
    rows, repeated = rows[repeated | unsure], repeated[repeated | unsure]
    part = (rows["prefix"] >> np.uint64(33)).astype(np.int32)
    return pa.table({
        "doc_id": pa.array(rows["doc"]), "text_key": pa.array(rows["text"]), "first": pa.array(rows["first"]),
        "n": pa.array(rows["n"]), "unsure": pa.array(part, mask=repeated),
    })


_TEXT_RUNS = "doc_id bigint, text_key bigint, first int, n int, unsure int"


def _by_text(runs: DataFrame, *names: str) -> DataFrame:
    """One row per text with the fields of its runs, one after the other."""
    return runs.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list(F.array(*names))).alias("runs"))


def _smallest(rows: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Smallest document of each row's group; groups start where `new` is true."""
    return np.minimum.reduceat(rows["doc"], np.flatnonzero(new))[np.cumsum(new) - 1] if len(rows) else rows["doc"]


def _compare_runs(table: pa.Table, common: np.ndarray) -> pa.Table:
    rows = _unpacked(table, _RUN)
    rows = rows[np.lexsort((rows["doc"], rows["run"], rows["prefix"]))]
    new_prefix, new_run = np.ones(len(rows), bool), np.ones(len(rows), bool)
    new_prefix[1:] = rows["prefix"][1:] != rows["prefix"][:-1]
    new_run[1:] = new_prefix[1:] | (rows["run"][1:] != rows["run"][:-1])
    repeated = _known(rows) | (rows["doc"] > _smallest(rows, new_run))
    kinds = np.add.reduceat(new_run.astype(np.int64), np.flatnonzero(new_prefix))[np.cumsum(new_prefix) - 1]
    return _found(rows, repeated, ~repeated & ((kinds > 1) | np.isin(rows["prefix"], common)))


_WINDOW = np.dtype([("window", "u8"), ("doc", "i8"), ("text", "i8"), ("first", "i4")])


def _compare_windows(table: pa.Table) -> pa.Table:
    found = _unpacked(table, _WINDOW)
    found = found[np.argsort(found["window"])]
    new = np.ones(len(found), bool)
    new[1:] = found["window"][1:] != found["window"][:-1]
    found = found[_known(found) | (found["doc"] > _smallest(found, new))]
    rows = np.zeros(len(found), _RUN)
    for name in ("doc", "text", "first"):
        rows[name] = found[name]
    rows["n"] = 1
    return _found(rows, np.ones(len(rows), bool), np.zeros(len(rows), bool))


def _packed_schema(kind: np.dtype) -> str:
    return "range int, " + ", ".join(f"{name} binary" for name in kind.names)


def _splitters(texts: DataFrame, range_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading bytes that cut the suffixes of a bounded sample of texts into equal ranges, and its common prefixes.

    A prefix is common if it alone would fill a quarter of a range.
    """
    n = texts.count()
    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(n, 1)), seed=1).select(F.left("text", F.lit(1 << 14)).alias("text"), F.octet_length("text").alias("n_bytes")).toArrow()
    leading, prefixes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for block in text_blocks(sample["text"].combine_chunks()) if sample.num_rows else ():
        _, suffix, _, _, prefix, _ = _runs(block)
        leading.append(_leading(block.data, suffix))
        prefixes.append(prefix.astype(np.uint64))
    leading = np.sort(np.concatenate(leading))
    total = float(np.mean(sample["n_bytes"].to_numpy())) * n if sample.num_rows else 0
    ranges = max(8, int(total / range_bytes) + 1)
    prefix, n_copies = np.unique(np.concatenate(prefixes), return_counts=True)
    common = prefix[n_copies >= max(COMMON, len(leading) / (4 * ranges))]
    return (leading[np.arange(1, ranges) * len(leading) // ranges] if len(leading) else leading), common


def remove_repeated_passages(documents: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """doc_id, `n_bytes`, the `kept` bytes and the `removed` spans of every document.

    Spans are (start, end) in bytes of the UTF-8 text, end exclusive, and never
    touch each other.
    """
    texts = documents.select(
        F.coalesce("doc_id", F.lit(_LAST_ID)).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_key", F.xxhash64("text"))
    splitters, common = _splitters(texts, range_bytes)
    n_ranges = len(splitters) + 1

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
            for block in text_blocks(batch.column("text"), 1 << 18):
                text, suffix, first, n, prefix, run = _runs(block)
                rows = np.empty(len(text), _RUN)
                rows["prefix"], rows["run"], rows["n"] = prefix, run, n
                rows["first"] = first - block.bounds[text]
                rows["doc"], rows["text"] = ids[block.first + text], keys[block.first + text]
                ranges = _range_of(_leading(block.data, suffix), rows["prefix"], splitters)
                yield np.where(np.isin(rows["prefix"], common), np.int32(-1), ranges), rows

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        common_parts = (common >> np.uint64(33)).astype(np.int32)
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
            for block in text_blocks(batch.column("text"), 1 << 18):
                window = _window_hashes(block.data)[1]
                for i in range(block.n_texts):
                    row = block.first + i
                    runs = batch.column("runs")[row].values.to_numpy().reshape(-1, 3)
                    places = _spread(runs)
                    rows = np.empty(len(places), _WINDOW)
                    rows["window"], rows["first"] = window[places + block.bounds[i]], places
                    rows["doc"], rows["text"] = ids[row], keys[row]
                    ranges = np.where(np.isin(runs[:, 2], common_parts), np.int32(-1), runs[:, 2] % np.int32(n_ranges))
                    yield np.repeat(ranges, runs[:, 1]), rows

    runs = settled(
        texts.mapInArrow(lambda batches: _packed_batches(chosen(batches), n_ranges), _packed_schema(_RUN))
        .groupBy("range")
        .applyInArrow(lambda table: _compare_runs(table, common), _TEXT_RUNS)
    )
    unsure = _by_text(runs.where("unsure IS NOT NULL"), "first", "n", "unsure")
    more = settled(
        texts.join(unsure, ["doc_id", "text_key"])
        .mapInArrow(lambda batches: _packed_batches(windows(batches), n_ranges), _packed_schema(_WINDOW))
        .groupBy("range")
        .applyInArrow(_compare_windows, _TEXT_RUNS)
    )
    repeated = _by_text(runs.where("unsure IS NULL").union(more), "first", "n")
    return texts.join(repeated, ["doc_id", "text_key"], "left").select("doc_id", "text", F.coalesce("runs", F.array().cast("array<int>")).alias("runs")).mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start:int,end:int>>"
    )


def _spread(runs: np.ndarray) -> np.ndarray:
    """Every window of runs given as (first window, number, ...)."""
    n = runs[:, 1].astype(np.int64)
    return np.repeat(runs[:, 0] - np.cumsum(n) + n, n) + np.arange(n.sum())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's repeated windows into spans and cut them out."""
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for block in text_blocks(batch.column("text"), 4 << 20):
            sizes, kept, spans, bounds = [], [], [], [0]
            for i in range(block.n_texts):
                data = block.data[block.bounds[i] : block.bounds[i + 1]]
                pairs = batch.column("runs")[block.first + i].values.to_numpy()
                pairs = pairs.reshape(-1, 2)[np.argsort(pairs[::2])]
                start, end = pairs[:, 0], pairs.sum(axis=1) + LENGTH - 1
                new = np.ones(len(pairs), bool)
                new[1:] = start[1:] > np.maximum.accumulate(end)[:-1]
                start, end = start[new], np.maximum.reduceat(end, np.flatnonzero(new)) if len(pairs) else end
                edges = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
                spans.append(np.stack([start, end], axis=1).astype(np.int32))
                bounds.append(bounds[-1] + len(start))
            both = np.concatenate(spans)
            removed = pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["start", "end"])
            own = ids[block.first : block.first + block.n_texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None if i == _LAST_ID else i for i in own], pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(kept, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), removed),
                ],
                ["doc_id", "n_bytes", "kept", "removed"],
            )
