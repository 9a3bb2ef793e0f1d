"""Vector links, SimHash groups and components against plain comparisons of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from emporium.llm.components import connected_components
from emporium.llm.simhash import close_pairs, covering_masks, fingerprint, near_duplicates
from emporium.llm.vector_neighbours import PIVOTS, cheapest_pivots, vector_links


class Groups:
    """Union-find whose roots are the smallest members."""

    def __init__(self, pairs=()):
        self.parent = {}
        for a, b in pairs:
            a, b = self.of(a), self.of(b)
            self.parent[max(a, b)] = min(a, b)

    def of(self, x):
        while self.parent.get(x, x) != x:
            x = self.parent[x]
        return x


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(1000 + i, 1001 + i) for i in range(20)]
    found = dict(connected_components(spark.createDataFrame([*links, (7, None)], "a long, b long")).collect())
    groups = Groups(links)
    assert all(found.get(x, x) == groups.of(x) for pair in links for x in pair)


def test_vectors_link_as_in_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [
        (i, (centres[i % 12] + rng.normal(size=16) * (0.15 if i % 3 else 0.02)).tolist(), i % 2) for i in range(300)
    ]
    rows += [(1000 + i, rows[0][1], 0) for i in range(40)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_links(frame, pivots=4, home_tile=16, tile=50).collect()}
    assert found == {r.vec_id: r for r in vector_links(frame, home_tile=2, tile=4).collect()}

    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    pairs = []
    for i, (a, v, label) in enumerate(usable):
        for b, w, other in usable[i + 1 :]:
            if label == other and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                pairs.append((a, b))
    links, groups = Counter(x for pair in pairs for x in pair), Groups(pairs)
    assert len(pairs) > 800 and len(found) == len(rows)
    for vec_id, _, _ in rows:
        row = found[vec_id]
        assert (row.n_links, row.component_id, row.kept) == (links[vec_id], groups.of(vec_id), groups.of(vec_id) == vec_id)


def test_pivots_grow_with_the_table():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(300, 32))
    sample = centres[rng.integers(300, size=4096)] + rng.normal(size=(4096, 32)) * 0.1
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    counts = [cheapest_pivots(sample, 0.2, n, n * n) for n in (1e3, 1e4, 2e4, 4e4, 1e5, 1e7)]
    assert counts == sorted(counts) and (counts[0], counts[-1]) == (PIVOTS[0], PIVOTS[-1])
    assert cheapest_pivots(sample[:1], 0.2, 1, 1) == PIVOTS[0]


def test_every_two_bits_are_left_out_by_some_mask():
    masks = [m & (1 << 64) - 1 for m in covering_masks(2)]
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(64))


def test_crowded_buckets_give_the_same_groups(spark):
    rng = random.Random(8)
    seeds = [rng.getrandbits(63) for _ in range(6)]
    values = sorted({s ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for s in seeds for _ in range(60)})
    frame = spark.createDataFrame([(v,) for v in values], "bits long")
    for radius in (1, 2):
        want = Groups((a, b) for i, a in enumerate(values) for b in values[i + 1 :] if (a ^ b).bit_count() <= radius)
        for crowded in (1, 10_000):
            got = Groups(map(tuple, close_pairs(frame, radius, crowded).collect()))
            assert [got.of(v) for v in values] == [want.of(v) for v in values]


def test_near_duplicate_texts_share_a_component(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    text = " ".join(rng.choices(words, k=900))
    rows = [(5, text), (6, text.upper()), (7, text + " end"), (8, " ".join(rng.choices(words, k=900))), (9, None), (10, " \n")]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].component_id for i in (5, 6, 8, 9, 10)] == [5, 5, 8, 9, 9]
    assert found[9].fingerprint == "0" * 16 and int(found[5].fingerprint, 16) == fingerprint(text.encode())
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
