"""Tests of hard-negative mining against a brute-force version."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hard_negatives as mining

ROWS = "vec_id long, label int, embedding array<float>, score string"


def by_brute_force(rows, anchors):
    """Positives and their negatives from all pairs with an anchor."""
    points = {}
    for vec_id, label, vector, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            points[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = []
    for anchor in (a for a in anchors if a in points):
        label, vector = points[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in points.items() if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            found += [(anchor, i, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(inside[:5], 1)]
    return sorted(found)


def made_up(n, seed):
    """Vectors around a few centres, with ties, copies and unusable rows."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 8))
    rows = []
    for i in range(n):
        vector = (centres[draw.integers(6)] + draw.normal(size=8) / 3).round(1 if i % 3 else 5).tolist()
        rows.append((i, int(draw.integers(4)), vector, "x"))
    copy = rows[5][2]
    rows += [(n + i, i % 2, copy, None) for i in range(60)]
    rows[1] = (1, None, copy, "x")
    rows[2] = (2, 1, None, "x")
    rows[3] = (3, 1, [math.nan, *copy[1:]], "x")
    rows[4] = (4, 1, [None, *copy[1:]], "x")
    rows[20] = (20, 1, [-math.inf, *copy[1:]], "x")
    return rows


@pytest.mark.parametrize("shard", [20_000, 100])
def test_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(mining, "SHARD_VECTORS", shard)
    rows = made_up(900, shard)
    found = mining.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 20 == 0).collect()
    want = by_brute_force(rows, range(0, 1000, 20))
    assert sorted(map(tuple, found)) == want and len(want) > 100


def test_scores_beyond_floating_point_are_exact(spark):
    rows = [(i, i % 2, [2.0**21 + i / 4, 2.0**20 * (i % 5)], None) for i in range(40)]
    found = mining.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == by_brute_force(rows, [0])


def test_search_leaves_boxes_out():
    """An anchor far off in one direction needs few of the leaves."""
    draw = np.random.default_rng(1)
    points = draw.normal(size=(20_000, 3))
    tree = mining.RTree(np.arange(20_000), np.zeros(20_000, int), points)
    best = tree.search(-1, 0, True, np.array([1.0, 0, 0]), [(-np.inf, np.inf)], 3)[0]
    assert [-i for _, i in best] == np.argsort(-points[:, 0])[:3].tolist()
    assert max(map(len, mining.packed_leaves(points))) <= mining.LEAF_VECTORS
    assert np.array_equal(np.sort(np.concatenate(mining.packed_leaves(points))), np.arange(20_000))


def test_no_rows_or_anchors(spark):
    empty = spark.createDataFrame([], ROWS)
    assert mining.hard_negatives(empty, F.col("vec_id") == 0).count() == 0
    alone = spark.createDataFrame([(1, 1, [], None), (1, 1, [], None), (2, 0, [1.0], None)], ROWS)
    assert mining.hard_negatives(alone, F.col("vec_id") == 7).count() == 0
    assert mining.hard_negatives(alone, F.lit(True)).count() == 0
