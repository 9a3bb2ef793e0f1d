"""Repeated keys fail a load and are listed in full."""

from __future__ import annotations

import pytest

from emporium import jobs
from emporium.operators.quality import ConstraintViolation
from emporium.plans.store_load import constraint_findings
from emporium.sources import fs


def test_every_repeated_key_is_listed(spark, tmp_path):
    rows = [(i, f"name {i // 2}", None) for i in range(40)]
    categories = spark.createDataFrame(rows, "category_id long, category_name string, logo string")
    (finding,) = constraint_findings({"category": categories}, details=str(tmp_path / "findings"))
    assert "20 repeated values" in finding
    assert spark.read.parquet(finding.rsplit(" ", 1)[1]).count() == 20


def test_a_repeated_category_name_fails_the_load(spark, tmp_path, small_dir, monkeypatch):
    rows = [(1, "Books", None), (2, "Books", None)]
    categories = spark.createDataFrame(rows, "category_id long, category_name string, logo string")
    monkeypatch.setattr(jobs, "_lazy_store", lambda *_: {"category": categories})
    with pytest.raises(ConstraintViolation, match="category_name"):
        jobs.load_categories(spark, small_dir)


def test_changed_files_change_their_stamps(spark, tmp_path):
    (tmp_path / "part-0").write_text("a")
    before = fs.file_stamps(spark, str(tmp_path))
    (tmp_path / "part-0").write_text("ab")
    assert len(before) == 1 and fs.file_stamps(spark, str(tmp_path)) != before
    assert fs.file_stamps(spark, str(tmp_path / "missing")) == []
