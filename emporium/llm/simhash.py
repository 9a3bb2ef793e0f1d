"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint keeps, for each of 64 bits, what most of a text's word shingles
hash to, so similar texts differ in few bits.  To find all pairs within a
radius r, the bits are dealt to the non-zero vectors of r + 1 coordinates over
{0, 1}; each such vector v also names a table, whose mask keeps the bits whose
vector has an odd product with v.  Any r differing bits leave some v
orthogonal to all of them, so every close pair agrees on that table's masked
bits and meets in one of its buckets: no pair is missed.

Small buckets compare their members.  In a crowded bucket all pairs would be
too many; there, each fingerprint is hung on every value one bit away or less.
Two fingerprints share such a value exactly if they differ in at most two
bits, so the same links follow from rows in proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.storage import settled

SEED = 42
CROWDED = 32


def fingerprint(text: bytes, words: int = 3) -> int:
    """64-bit SimHash of the text's shingles of so many words; 0 without a word.

    A-Z count as a-z; a text of fewer words is one shingle.  A bit is set if
    it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(tokens) - words + 1)
    begin, stop = starts[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(begin, stop, strict=True)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 15):
        part = hashes[first : first + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, bits) for every document; null texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, bits bigint")


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two 64-bit values within the radius agree under one of them."""
    vectors = range(1, 1 << (radius + 1))
    owner = [1 + bit % len(vectors) for bit in range(64)]
    masks = [sum(1 << bit for bit in range(64) if (owner[bit] & v).bit_count() % 2) for v in vectors]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_pairs(values: DataFrame, radius: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that join all of `values` (bits) within the radius into the same components.

    Every link but those of crowded buckets is a pair within the radius; a
    crowded bucket links to one member per shared neighbour instead.
    """
    if radius not in (1, 2):
        raise ValueError("crowded buckets are exact for a radius of 1 or 2 bits")
    masks = F.array(*(F.struct(F.lit(t).alias("t"), F.lit(m).alias("m")) for t, m in enumerate(covering_masks(radius))))
    members = (
        values.select("bits", F.explode(masks).alias("mask"))
        .select("bits", F.col("mask.t").alias("t"), F.col("bits").bitwiseAND(F.col("mask.m")).alias("bucket"))
    )
    sizes = members.groupBy("t", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = settled(members.join(sizes, ["t", "bucket"]))
    small = members.where(F.col("size") <= crowded)
    pairs = (
        small.select("t", "bucket", F.col("bits").alias("a"))
        .join(small.select("t", "bucket", F.col("bits").alias("b")), ["t", "bucket"])
        .where(f"a < b AND bit_count(a ^ b) <= {radius}")
        .select("a", "b")
    )
    if radius == 2:  # values one bit away or less
        near = [F.col("bits"), *(F.expr(f"bits ^ shiftleft(1L, {i})") for i in range(64))]
    else:  # the value without each bit in turn, told apart by that bit
        near = [F.struct(F.lit(i), F.expr(f"bits & ~shiftleft(1L, {i})")) for i in range(64)]
    around = members.where(F.col("size") > crowded).select("bits").distinct()
    spread = around.select("bits", F.explode(F.array(*near)).alias("near"))
    low = spread.groupBy("near").agg(F.min("bits").alias("a"), F.max("bits").alias("top")).where("a < top")
    hung = spread.join(low, "near").where("bits != a").select("a", F.col("bits").alias("b"))
    return pairs.union(hung)


def near_duplicates(documents: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, `fingerprint` (16 hex digits) and `component_id` of every document.

    Documents are linked if their fingerprints differ in at most `radius`
    bits; `component_id` is the smallest doc_id reachable over links, the
    document itself included.  Texts without words share fingerprint 0 and are
    linked like any others.  Repeated doc_ids give repeated rows.
    """
    marked = settled(fingerprints(documents, words))
    values = settled(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    links = close_pairs(values.select("bits"), radius)
    first = values.select(F.col("bits").alias("a"), F.col("first_id").alias("first_a"))
    second = values.select(F.col("bits").alias("b"), F.col("first_id").alias("first_b"))
    joined = links.join(first, "a").join(second, "b").select("first_a", "first_b")
    components = connected_components(joined).withColumnRenamed("node", "first_id")
    roots = values.join(components, "first_id", "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(roots, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
