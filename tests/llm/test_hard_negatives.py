"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
from pyspark.sql import functions as F

from txnrisk.llm import hard_negatives as H

COLUMNS = "vec_id long, embedding array<double>, label int, score double, rank int"


def brute_force(rows, every, positives=5, negatives=3):
    fine = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, own, v in fine:
        if a % every:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, label) for i, label, w in fine if i != a)
        for score, p, _ in [x for x in scored if x[2] == own][:positives]:
            hard = [x for x in scored if x[2] != own and 50 * -score <= 100 * -x[0] <= 95 * -score][:negatives]
            out += [(a, p, r, n, -score, -s) for r, (s, n, _) in enumerate(hard, 1)]
    return sorted(out)


def mined(spark, rows, every):
    return sorted(map(tuple, H.mine_hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % every == 0).collect()))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(H, "TILE", 150)
    r = np.random.default_rng(3)
    centres = r.normal(0, 0.2, (4, 12))
    rows = [(i, (centres[i % 4] + r.normal(0, 0.1, 12)).tolist(), int(r.integers(0, 3)), 0.5, 1) for i in range(900)]
    rows += [(i, rows[8][1], i % 2, 0.5, 1) for i in range(900, 1300)]  # a large group of equal vectors
    odd = [None, [], [0.5], [None] * 12, [float("nan")] + [0.1] * 11, [float("inf")] * 12]
    rows += [(2000 + 10 * i, v, 1, 0.5, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None, 0.5, 1), (None, rows[0][1], 1, 0.5, 1)]
    got = mined(spark, rows + rows[:50], 10)
    assert got == brute_force(rows, 10) and len(got) > 500


def test_large_numbers_are_exact(spark):
    """Scores between 2**53 and 2**63, many of which differ by less than a double can tell."""
    rows = [(i, [3e6 + i / 256, 1e6 - i * i, 1.0], i % 2, 0.5, 1) for i in range(40)] + [(50 + i, [2e6 + i / 256, 5e5, 1.0], 1, 0.5, 1) for i in range(9)]
    assert mined(spark, rows, 4) == brute_force(rows, 4) != []
    huge = [(i, [1e300, 1e300], i, 0.5, 1) for i in range(3)] + [(9, [1e300, 1e300], 0, 0.5, 1)]
    assert mined(spark, huge, 1) == []


def test_no_rows(spark):
    assert mined(spark, [], 1) == [] and mined(spark, [(1, [0.5], 1, 0.5, 1)], 1) == []


def test_boxes_hold_all_scores():
    r = np.random.default_rng(1)
    rows, anchors = r.integers(-99, 99, (1000, 5)).astype(float), r.integers(-99, 99, (20, 5)).astype(float)
    pages = H.sort_tile(rows, 30)
    assert sorted(np.concatenate(pages)) == list(range(1000)) and max(map(len, pages)) <= 30 and len(pages) <= 64
    tree = H.Tree(np.arange(1000), np.zeros(1000, int), rows, 30)
    least, largest = tree.intervals(anchors)
    for box, (_, _, inside) in enumerate(tree.leaves):
        scores = anchors @ inside.T
        assert (least[:, box] <= scores.min(1)).all() and (scores.max(1) <= largest[:, box]).all()
    assert (largest[:, -1] >= largest.max(1)).all()
