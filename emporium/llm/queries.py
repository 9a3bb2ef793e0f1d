"""Training-data jobs over a folder of documents, embeddings, pages, labels and conversations.

Each takes a Spark session and the folder, runs one operator over the whole
table and reduces its output to ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    chat_format, collocations, periodic_runs, personal_data, quality_rules, repeated_passages,
    sequence_packing, shared_word_windows, simhash, source_mixing, toxicity, vector_neighbours, warc,
)
from emporium.llm.storage import settled
from emporium.session import checkpoint_root

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of documents that no toxicity label is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by fixed limits and then by learned rules."""
    statistics = settled(quality_rules.document_statistics(table(spark, folder, "documents")))
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return quality_rules.judge_documents(statistics, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rules_passed")).alias("kept"), "rules",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors with a cosine of at least 0.98 and equal labels."""
    return vector_neighbours.vector_links(table(spark, folder, "embeddings"), min_cosine=0.98)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document adds to a mix of all sources, at 150 % of their size."""
    known = table(spark, folder, "labels").where("quality IS NOT NULL")
    weight = F.when(F.col("quality") == 1, QUALITY_WEIGHTS[1]).otherwise(QUALITY_WEIGHTS[0])
    return source_mixing.mix_sources(
        table(spark, folder, "documents"), quality=known.select("doc_id", weight.alias("weight"))
    ).select("doc_id", "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 tokens."""
    documents = table(spark, folder, "documents")
    pieces = sequence_packing.token_pieces(documents, tokenizer_file())
    placed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return sequence_packing.pack_sequences(placed, sequence_packing.packing_groups(documents))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    return toxicity.score_documents(documents, toxicity.train_on(documents, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentences",
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of three-word shingles, linked at up to two differing bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=3, radius=2)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by format, a digest of those spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(personal_data.span_count("base", kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(personal_data.spans_text("base"), 256).alias("base_sha256"),
        personal_data.spans_text("spans").alias("spans"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Turns and learned texts of every formatted conversation, read back from it, as counts and digests."""
    read = chat_format.read_back(chat_format.format_conversations(conversations))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the WARC archives that the job writes to the shared folder."""
    target = warc.new_archive_folder(checkpoint_root(spark))
    archives = settled(warc.write_archives(table(spark, folder, "pages"), target))
    return warc.read_archives(archives, target, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of documents before it."""
    cut = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def texts_without_shared_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the word windows of documents before it."""
    cut = shared_word_windows.remove_shared_windows(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases per language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"), most=2000)


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one that repeats most often, and digests of runs and rest."""
    more = "r.length * best.period > best.length * r.period"
    best = F.expr(f"aggregate(runs, runs[0], (best, r) -> if({more}, r, best))")
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (
        periodic_runs.find_periodic_runs(documents)
        .withColumn("best", F.when(F.size("runs") > 0, best))
        .select(
            "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
