"""From raw documents to packed training sequences.

Every stage takes what the one before it kept, written as Parquet and read
again, so a lost executor or a stopped run costs one stage at most.

Ids may be null or repeated: the first stage writes a number of its own to every
row, `row`, by which the later ones tell rows apart.  Documents without such
numbers get them where they are needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import personal_data, sequence_packing, simhash, source_mixing, toxicity
from emporium.llm.queries import QUALITY_WEIGHTS, held_out, table, tokenizer_file
from emporium.llm.storage import settled
from emporium.session import checkpoint_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a `row` number that stays the same however often they are read."""
    return docs if "row" in docs.columns else settled(docs.withColumn("row", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity, numbered; each row is scored by its own text, whatever its id."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out())
    scores = toxicity.score_documents(docs, toxicity.train_on(docs, labels), carried=COLUMNS[1:])
    return scores.where("score < 0.5").select(*COLUMNS, F.monotonically_increasing_id().alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    One row of a group stays, also where rows share that id; a null id counts as the largest.
    """
    docs = numbered(docs)
    groups = simhash.near_duplicates(docs.select(F.col("row").alias("doc_id"), "text"), words=3, radius=2)
    first = (
        groups.select(F.col("doc_id").alias("row"), "component_id")
        .join(docs.select("row", "doc_id"), "row")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"))
    )
    return docs.join(first.select("first.row"), "row", "left_semi").select(*COLUMNS, "row")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; rows with null or repeated ids each by their own text."""
    docs = numbered(docs)
    found = personal_data.find_personal_data(docs.select(F.col("row").alias("doc_id"), "text")).where("size(spans) > 0")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        personal_data.redacted(F.col("text"), F.col("spans"))
    )
    return (
        docs.join(found.select(F.col("doc_id").alias("row"), "spans"), "row", "left")
        .withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS, "row")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; rows with null or repeated ids are taken one by one."""
    docs = numbered(docs)
    weight = F.when(F.col("quality") == 1, QUALITY_WEIGHTS[1]).otherwise(QUALITY_WEIGHTS[0])
    quality = table(spark, sf_dir, "labels").where("quality IS NOT NULL").select("doc_id", weight.alias("weight"))
    mix = source_mixing.mix_sources(docs, quality=quality, row="row").select("row", "copies")
    return (
        docs.join(mix.where("copies > 0"), "row")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(*COLUMNS)
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, as 16-bit numbers, and its place in a training sequence.

    Rows with null or repeated ids are packed one by one.
    """
    pieces = sequence_packing.token_pieces(docs, tokenizer_file(), id_bytes=2)
    return sequence_packing.pack_sequences(pieces, sequence_packing.packing_groups(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_targets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; returns the packed pieces."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
