"""Hilbert order and nearest vectors against brute force."""

import math
import random

import numpy as np

from fxledger.llm.neighbours import hilbert_index, neighbours_of_every_hundredth


def test_hilbert_neighbours_differ_by_one_step():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index.tolist()) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1)
    assert (steps == 1).all()


def brute_force(rows):
    good = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return {q: sorted((math.dist(good[q], v), i) for i, v in good.items() if i != q)[:10] for q in good if q % 100 == 0}


def found(spark, folder, rows):
    path = folder(embeddings=(rows, "vec_id long, embedding array<float>"))
    got = {}
    for r in sorted(neighbours_of_every_hundredth(spark, path).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    return got


def test_recall_with_copies_and_odd_vectors(spark, folder):
    rng = random.Random(7)
    centres = [[rng.randint(-40, 40) for _ in range(12)] for _ in range(20)]
    rows = [(i, [float(c + rng.randint(-9, 9)) for c in rng.choice(centres)]) for i in range(1, 3000)]
    rows += [(i, rows[5][1]) for i in range(3000, 3600)]
    rows += [(5000, None), (5100, [0.0] * 12), (5200, [float("nan")] * 12), (5300, [None] * 12), (5400, []), rows[99]]
    want, got = brute_force(rows), found(spark, folder, rows)
    assert set(got) == set(want)
    hits = sum(len(set(want[q]) & set(got[q])) for q in want)
    assert hits >= 0.93 * sum(map(len, want.values()))
    assert got[3300] == want[3300]


def test_few_vectors(spark, folder):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 0.5])]
    assert found(spark, folder, rows) == brute_force(rows)


def test_no_vectors(spark, folder):
    assert found(spark, folder, []) == {}
