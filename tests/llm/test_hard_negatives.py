"""Hard negatives against a brute-force search. All vectors are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridlens.llm import hard_negatives as hn

ROW = "id long, label long, vector array<long>"


def _brute_force(rows, anchors, positives, negatives):
    want = []
    for a, label, one in anchors:
        score = lambda v: sum(x * y for x, y in zip(one, v, strict=True))
        others = [(-score(v), i, l) for i, l, v in rows if i != a and len(v) == len(one) and v]
        for s, p, _ in sorted(o for o in others if o[2] == label)[:positives]:
            near = sorted(o for o in others if o[2] != label and 80 * -s <= 100 * -o[0] <= 100 * -s)
            want += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(near[:negatives])]
    return sorted(want)


@pytest.mark.parametrize("seed,spread", [(1, 1), (2, 6)])
def test_matches_brute_force(spark, monkeypatch, seed, spread):
    monkeypatch.setattr(hn, "PART_ROWS", 30)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hn, "MANY", 0.6)
    rng = random.Random(seed)
    middles = [[rng.randint(-9, 9) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(500):
        stretch = rng.randint(1, spread)
        rows.append((i, rng.randint(0, 3), [stretch * (x + rng.randint(-2, 2)) for x in rng.choice(middles)]))
    rows += [(500 + i, i % 3, rows[0][2]) for i in range(40)]  # many equal scores
    rows += [(600, 1, []), (601, 1, [3, 4]), (602, 2, [3, 3]), (603, 1, [0] * 6), (604, 9, [1] * 6)]
    table = spark.createDataFrame(rows, ROW)
    got = hn.mine_negatives(table, table.filter("id % 4 = 0 OR id > 590"))
    assert sorted(map(tuple, got.collect())) == _brute_force(rows, [r for r in rows if r[0] % 4 == 0 or r[0] > 590], 5, 5)


def test_coordinate_ranges_keep_every_row_within_the_angle():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(2000, 8))
    lists = hn.CoordinateLists(rows, np.linalg.norm(rows, axis=1))
    left = 0
    for anchor in rows[:50] / np.linalg.norm(rows[:50], axis=1)[:, None]:
        for cosine in (0.1, 0.7, 0.95, 1.0):
            near = set(np.flatnonzero(lists.unit @ anchor >= cosine).tolist())
            found = set(lists.candidates(anchor, cosine).tolist())
            assert near <= found
            left += len(found) if cosine == 0.95 else 0
    assert left < 0.1 * 50 * len(rows)  # steep angles leave few rows to multiply out


def test_rows_that_take_no_part(spark):
    rows = [
        (1, [0.5, -0.01], 1, "x"), (1, [0.5, -0.01], 1, "x"), (1, [0.5, 0.5], 2, "x"), (2, None, 1, "x"), (3, [1.0, None], 1, "x"),
        (4, [float("nan")], 1, "x"), (5, [float("-inf")], 1, "x"), (6, [1.0], None, "x"), (None, [1.0], 1, "x"),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, vector string")
    vectors = hn.labelled_vectors(table, 64.0)
    assert [tuple(r) for r in vectors.collect()] == [(1, 1, [32, -1])]
    assert hn.mine_negatives(vectors, vectors).count() == 0
    assert hn.mine_negatives(vectors.limit(0), vectors.limit(0)).count() == 0
