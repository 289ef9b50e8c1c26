"""Searches over blocks of vectors when a session has many shuffle partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.llm.hard_negatives import _pairs, encode, hard_negatives
from botsift.llm.vector_search import top_neighbours


@pytest.fixture
def many_rows(spark):
    """Made-up vectors, too many for a copy of all for each shuffle partition to fit into memory."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    vectors = np.random.default_rng(8).integers(-99, 99, (600, 512))
    rows = spark.createDataFrame([(i, i % 2, v.tolist()) for i, v in enumerate(vectors)], "id long, label long, vector array<long>")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    yield rows, vectors @ vectors.T
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_neighbours_with_many_partitions(many_rows):
    rows, scores = many_rows
    found = top_neighbours(rows.drop("label"), F.lit(True), 2).collect()
    want = {(q, r + 1, i, scores[q, i]) for q in range(600) for r, i in enumerate(
        sorted(set(range(600)) - {q}, key=lambda i: (-scores[q, i], i))[:2])}
    assert len(found) == 1200 and {(r.query_id, r.rank, r.id, r.score) for r in found} == want


def test_negatives_with_many_partitions(many_rows):
    rows, scores = many_rows
    want = set()
    for a in range(600):
        first = sorted(set(range(600)) - {a}, key=lambda i: (-scores[a, i], i))
        p = next(i for i in first if i % 2 == a % 2)
        near = [i for i in first if i % 2 != a % 2 and 50 * scores[a, p] <= 100 * scores[a, i] <= 95 * scores[a, p]][:1]
        want |= {(a, p, 1, i, scores[a, p], scores[a, i]) for i in near}
    found = hard_negatives(rows, F.lit(True), positives=1, negatives=1).collect()
    assert len(found) == len(want) > 500 and set(map(tuple, found)) == want


def test_matches_are_sought_only_within_their_label():
    rng = np.random.default_rng(3)

    def block(ids):
        """Made-up vectors; labels 5 and 9 are only among the queries, 0 and 2 to 4 only among the candidates."""
        vectors = rng.integers(-99, 99, (len(ids), 16)).astype(np.int8)
        codes = {name: values.tobytes() for name, values in encode(vectors.astype(float))._asdict().items()}
        labels = np.where(ids < 900, ids % 5, 1 + ids % 3 * 4)
        return labels, {"id": ids.tobytes(), "label": labels.tobytes(), "vector": vectors.tobytes(), "width": 16, **codes}

    asked, given = np.arange(900, 1500), np.arange(0, 900)
    (wanted, query), (labels, candidates) = block(asked), block(given)
    met = [(q, c) for p in _pairs(query, [candidates], same_label=True) for q in p.q["id"].tolist() for c in p.c["id"].tolist()]
    assert len(met) == len(set(met))
    assert set(met) == {(q, c) for q, a in zip(asked.tolist(), wanted) for c, b in zip(given.tolist(), labels) if a == b}
