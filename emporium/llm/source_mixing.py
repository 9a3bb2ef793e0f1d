"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a target in words.  Documents enter the mix in whole epochs
as long as the target holds the entire source; the rest of the target is
filled by Efraimidis-Spirakis sampling: each document draws an exponential key
divided by its quality weight, and documents are taken in key order until the
target is met.  Better documents have smaller keys on average.

The running total in key order needs no global sort.  Keys fall into slots
that keep their order; totals per slot tell which slot a target ends in, and
only that slot is sorted.

Nulls and odd input: a null text has size 0; a null source is a source of its
own, named last; a null, zero or negative weight counts as the smallest;
repeated rows are taken separately; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import settled

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """Target of every source of (source_key, source_order, source_size).

    Weights are dealt in source order, again and again.  Targets share
    `total_share` of all words by weight; where a target would exceed
    `max_epochs` times its source, it stops there and the others share the
    excess, by weight as before.  In terms of the water level that all targets
    rise with, a source is full once the level reaches its ratio of room to
    weight.
    """
    everything, by_ratio = Window.partitionBy(), Window.orderBy("ratio")
    dealt = F.array(*map(F.lit, map(float, weights)))
    ranked = (
        sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source_order"))))
        .withColumn("share", F.element_at(dealt, (F.col("rank") - 1) % len(weights) + 1))
        .withColumn("room", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("ratio", F.col("room") / F.col("share"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
    )
    filled = F.sum("room").over(by_ratio) + F.col("ratio") * (
        F.sum("share").over(everything) - F.sum("share").over(by_ratio)
    )
    full = ranked.withColumn("full", filled <= F.col("total"))
    spent = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(everything)
    open_share = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("share"))).over(everything)
    level = (F.col("total") - spent) / open_share
    return full.select(
        "source_key", "source_size",
        F.when(F.col("full"), F.col("room")).otherwise(level * F.col("share")).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_epochs: float = 2,
    quality: DataFrame | None = None,
    seed: int = 7,
    row: str | None = None,
) -> DataFrame:
    """doc_id, `size` in words, `source_size`, `target`, `copies` and `taken` words of every document.

    `quality` holds (doc_id, weight); documents it doesn't name weigh 1.  The
    document a target ends in is taken if at least half of it fits, so a
    source misses its target by half a document at most.  Reruns agree.  `row`
    names a column of row numbers that comes along; with it, rows without a
    doc_id draw their keys one by one.
    """
    numbers = [] if row is None else [row]
    documents = documents.select(
        "doc_id",
        *numbers,
        F.col("source").alias("source_order"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        word_count().alias("size"),
    )
    if quality is not None:
        known = quality.groupBy("doc_id").agg(F.avg("weight").alias("weight"))
        documents = documents.join(known, "doc_id", "left")
    else:
        documents = documents.withColumn("weight", F.lit(1.0))
    # A hash passes over nulls, so that a row number counts only without a doc_id.
    drawn = F.xxhash64("doc_id", *(F.when(F.col("doc_id").isNull(), F.col(n)) for n in numbers), F.lit(int(seed)).cast("long"))
    uniform = (drawn.bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
    documents = documents.withColumn(
        "key", -F.log(uniform) / F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-6))
    ).withColumn("slot", F.floor((1 - F.exp(-F.col("key"))) * SLOTS))
    documents = settled(documents.drop("weight"))

    per_slot = settled(
        documents.groupBy("source_key", "source_order", "slot").agg(F.sum("size").alias("slot_size"))
    )
    targets = source_targets(
        per_slot.groupBy("source_key", "source_order").agg(F.sum("slot_size").alias("source_size")),
        weights, total_share, max_epochs,
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1)
    earlier = Window.partitionBy("source_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        per_slot.withColumn("before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
        .join(targets, "source_key")
        .withColumn("epochs", epochs.cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("ends_here", F.expr("before < rest AND rest < before + slot_size"))
        .drop("source_order", "slot_size")
    )
    planned = documents.join(plan, ["source_key", "slot"])
    within = Window.partitionBy("source_key", "slot").orderBy("key", "doc_id", "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    last_slot = planned.where("ends_here").withColumn(
        "extra", (F.col("before") + running - F.col("size") / 2 <= F.col("rest")).cast("int")
    )
    whole_slots = planned.where("NOT ends_here").withColumn("extra", (F.col("before") < F.col("rest")).cast("int"))
    return last_slot.unionByName(whole_slots).select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") + F.col("extra")).alias("copies"),
        ((F.col("epochs") + F.col("extra")) * F.col("size")).cast("long").alias("taken"),
        *numbers,
    )
