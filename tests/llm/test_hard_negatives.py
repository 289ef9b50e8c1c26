"""Hard negatives against brute force, and the score intervals that filter candidates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.llm import vector_blocks as vb
from botsift.llm.hard_negatives import encode, hard_negatives, intervals


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, with ties, a third of equal rows and vectors of another length."""
    rng = np.random.default_rng(4)
    centres = rng.integers(-90, 90, (4, 20))
    own = [(i, int(rng.integers(3)), (centres[i % 4] + rng.integers(-40, 40, 20)).tolist()) for i in range(120)]
    return own + [(i, i % 3, centres[0].tolist()) for i in range(120, 180)] + [
        (i, i % 2, rng.integers(0, 9, 3).tolist()) for i in range(180, 200)] + [(200, 1, [0] * 20)]


def brute_force(rows):
    out = []
    for a, label, v in rows:
        if a % 5:
            continue
        scored = sorted((-int(np.dot(v, w)), i, own) for i, own, w in rows if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, j) for n, j, own in scored if own != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, i, r + 1, j, -p, -n) for r, (n, j) in enumerate(near)]
    return sorted(out)


def test_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(vb, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vb, "QUERY_ROWS", 15)
    odd = [(None, 1, [1] * 20), (301, None, [1] * 20), (302, 1, None), (303, 1, [])] + rows[:3]
    given = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, label long, vector array<long>, rank string")
    assert sorted(map(tuple, hard_negatives(given, F.col("id") % 5 == 0).collect())) == brute_force(rows)


def test_empty_table(spark):
    none = spark.createDataFrame([], "id long, label long, vector array<long>")
    assert hard_negatives(none, F.col("id") % 5 == 0).collect() == []


@pytest.mark.parametrize("width", [1, 3, 64, 100])
def test_intervals_hold_the_true_score_and_exclude_some(width):
    rng = np.random.default_rng(width)
    vectors = np.vstack([rng.normal(size=(500, width)) * 300, np.zeros((1, width)), np.eye(1, width)])
    queries = rng.normal(size=(30, width)) * 300
    low, high = intervals(queries, encode(vectors))
    true = queries @ vectors.T
    assert ((low <= true) & (true <= high)).all()
    if width >= 64:
        best = true.max(axis=1, keepdims=True)
        assert (high < 2 * best).mean() > 0.3 and (high - low < 2 * np.outer(
            np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)) + 1).mean() > 0.9


def test_values_without_a_whole_number_leave_a_vector_out(spark):
    vectors = [[0.5, -0.25], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], None, []]
    given = spark.createDataFrame([(v,) for v in vectors], "v array<float>")
    assert [r[0] for r in given.select(vb.on_grid(F.col("v"), 10)).collect()] == [[5, -3], None, None, None, None, None]
