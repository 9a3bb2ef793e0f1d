"""Phrase counts and scores against plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from emporium.llm import collocations, phrase_trie
from emporium.llm.phrase_trie import PhraseTrie, packed

DOCUMENTS = "doc_id long, text string, lang string, n long, phrase string"


def expected(rows: list[tuple], most: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def made_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["New", "york", "city", "é", "Él", "a", "b", "of", "the", "\x0bx", "q\x00", "z\x85"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    return [(i, t, rng.choice(["en", "en", "fr", None]), 1, "clash") for i, t in [*rows, (None, None), (7, ""), *rows[:9]]]


@pytest.mark.parametrize(("rows", "most"), [([], 5), ([(None, None, None, None, None)], 5), (made_rows(), 12), (made_rows(), 2000)])
def test_scores_equal_plain_counts(spark, rows, most):
    found = collocations.collocations(spark.createDataFrame(rows, DOCUMENTS), most, range_bytes=2000).collect()
    assert sorted(map(tuple, found)) == expected(rows, most)


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 4_000_000_007, 5_000_000_029
    found = spark.sql(
        f"SELECT 1000000 * (CAST({a} AS DECIMAL(18, 0)) * CAST({a} AS DECIMAL(18, 0)))"
        f" div (CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0))) AS score"
    ).first().score
    assert found == 10**6 * a * a // (left * right)


def test_bursting_and_spilling_lose_no_count(monkeypatch):
    monkeypatch.setattr(phrase_trie, "LARGEST_TABLE", 64)
    rng = np.random.default_rng(2)
    trie, want, got = PhraseTrie(), Counter(), Counter()
    for _ in range(60):
        words = np.minimum(rng.zipf(1.4, (3, 200)), 30).astype(np.int64)
        keys, counts = np.unique(packed(*words), return_counts=True)
        trie.add(keys, counts)
        want.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
        for part in trie.take_largest(rng.choice([0, 0, 0.5])):
            got.update(dict(zip(*(x.tolist() for x in part), strict=True)))
    assert len(trie.containers) > 8 and trie.starts == sorted(set(trie.starts))
    for part in trie.take_largest(1.0):
        got.update(dict(zip(*(x.tolist() for x in part), strict=True)))
    assert got == want and trie.size == 0
