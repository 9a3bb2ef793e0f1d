"""Periodic runs against a search through all periods, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from emporium.llm.periodic_runs import find_periodic_runs

DOCUMENTS = "doc_id long, text string, runs string"


def slow_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of every period, without those that have a smaller period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_texts() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "a", "a " * 5, "a " * 6, "a " * 700, "b\n" + "x y\t" * 40 + "x", "ab " * 3 + "b " * 9]
    for _ in range(500):
        words = rng.choices("abc", k=rng.randint(0, 12))
        for _ in range(rng.randint(0, 4)):
            unit = rng.choices("abc", k=rng.randint(1, 7))
            words += (unit * rng.randint(2, 9))[: rng.randint(3, 40)] + rng.choices("abcd", k=rng.randint(0, 3))
        texts.append(rng.choice([" ", "\n", "  "]).join(words * rng.choice([1, 1, 1, 3, 5])))
    return texts


def test_runs_equal_a_search_through_all_periods(spark):
    texts = made_texts()
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCUMENTS)
    found = find_periodic_runs(rows).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = slow_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.n_words == len(words)


@pytest.mark.parametrize("rows", [[], [(None, "a " * 8, None), (None, "a " * 8, None), (3, None, None), (3, "q", None)]])
def test_repeated_ids_and_empty_tables(spark, rows):
    found = find_periodic_runs(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id or -1, r.collapsed) for r in found) == sorted(
        (i or -1, {"q": "q", None: ""}.get(t, "a")) for i, t, _ in rows
    )
