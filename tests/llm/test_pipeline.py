"""Stages of the corpus pipeline on rows with null and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_rows() -> list[tuple]:
    """Made-up documents: four without an id, three that share one, and one that is there three times."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ran", "tol", "mis", "ker", "pod") for b in ("da", "ve", "lo", "pi", "su", "ne")]
    texts = [" ".join(rng.choices(words, k=60)) + f" a{i}@mail.example.com" for i in range(12)]
    ids = [None, None, None, None, 7, 7, 7, 20, 21, 22, 23, 24]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts, strict=True)]
    return [*rows, rows[-1], rows[-1], (None, texts[7], "en", "web", len(texts[7])), rows[0]]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(i, 0, i % 2) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_one_row_of_each_group_of_near_duplicates_stays(spark, folder):
    rows = made_rows()
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), folder).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter((r[0], r[1]) for r in rows[:12])


def test_personal_data_goes_from_every_row(spark, folder):
    rows = made_rows()
    clean = corpus_pipeline.redact_personal_data(spark, spark.createDataFrame(rows, COLUMNS), folder).collect()
    want = Counter((r[0], r[1][: r[1].rindex(" ")] + " [EMAIL]") for r in rows)
    assert Counter((r.doc_id, r.text) for r in clean) == want


def test_mix_takes_every_row_by_itself(spark, folder):
    rows = made_rows()
    mixed = Counter(r.text for r in corpus_pipeline.mix_to_targets(spark, spark.createDataFrame(rows, COLUMNS), folder).collect())
    there = Counter(r[1] for r in rows)
    assert all(there[t] <= mixed[t] <= 2 * there[t] for t in there)
    assert abs(sum(mixed.values()) - 1.5 * len(rows)) <= 1


def test_toxicity_and_packing_keep_every_row(spark, folder):
    rows = made_rows()
    docs = spark.createDataFrame(rows, COLUMNS)
    clean = corpus_pipeline.drop_toxic(spark, docs, folder).collect()
    assert Counter((r.doc_id, r.text) for r in clean) == Counter((r[0], r[1]) for r in rows)
    assert len({r.row for r in clean}) == len(rows)
    packed = corpus_pipeline.pack_documents(spark, docs, folder).collect()
    assert Counter(r.doc_id for r in packed) == Counter(r[0] for r in rows)
