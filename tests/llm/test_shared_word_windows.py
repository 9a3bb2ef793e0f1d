"""Removal of word windows that earlier documents have, against a table of all windows, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from emporium.llm.shared_word_windows import COVER, PERIOD, WINDOW, remove_shared_windows

DOCUMENTS = "doc_id long, text string, places string"


def expected(rows: list[tuple]) -> list[tuple]:
    last = 1 << 63
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in rows]
    first: dict[tuple, int] = {}
    for (doc_id, _, _), own in zip(rows, words, strict=True):
        for i in range(len(own) - WINDOW + 1):
            window = tuple(own[i : i + WINDOW])
            first[window] = min(first.get(window, last), last if doc_id is None else doc_id)
    results = []
    for (doc_id, _, _), own in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(own) - WINDOW + 1):
            if first[tuple(own[i : i + WINDOW])] < (last if doc_id is None else doc_id):
                gone.update(range(i, i + WINDOW))
        results.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return results


def made_rows() -> list[tuple]:
    rng = random.Random(5)
    shared = rng.choices("abcdefgh", k=400)
    rows = [(0, None), (1, ""), (2, " ".join(shared)), (None, " ".join(shared)), (3, "x " * 300), (4, "x " * 130), (4, "x " * 49)]
    for i in range(250):
        words: list[str] = []
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(340)
            words += shared[at : at + rng.choice([20, 48, 49, 50, 51, 60, 90])] + rng.choices("abcdefgh", k=rng.randint(0, 30))
        rows.append((rng.choice([10 + i, 10 + i, 12, None]), rng.choice([" ", "\n", " \t"]).join(words)))
    rows += rows[-3:]
    return [(*row, "clash") for row in rows]


def test_any_two_places_step_to_the_cover_together():
    for distance in range(PERIOD):
        assert any((a + distance) % PERIOD in COVER for a in COVER)


@pytest.mark.parametrize("rows", [[], [(None, None, None)], made_rows()])
def test_kept_words_equal_a_table_of_all_windows(spark, rows):
    found = remove_shared_windows(spark.createDataFrame(rows, DOCUMENTS)).collect()
    by_id = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    assert sorted(map(tuple, found), key=by_id) == sorted(expected(rows), key=by_id)
