"""Hard negatives against a search over all pairs.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, score int"


def whole(vector):
    return None if vector is None or any(v is None or not np.isfinite(v) for v in vector) else [int(np.floor(256 * v)) for v in vector]


def expected(rows, anchors, positives=5, negatives=5):
    rows = [(i, label, whole(v)) for i, label, v, _ in rows if label is not None and whole(v) is not None]
    out = []
    for anchor, label, vector in {r[0]: r for r in rows if r[0] in anchors}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows)
        for less, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fits = [s for s in scored if s[2] != label and 80 * -less <= 100 * -s[0] <= 100 * -less][:negatives]
            out += [(anchor, positive, n + 1, i, -less, -score) for n, (score, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Clusters that cross labels, ties, repeated vectors, and rows that take no part."""
    random = np.random.default_rng(4)
    centers = random.normal(0, 0.3, (6, 70))
    rows = [(i, int(random.integers(4)), (centers[i % 6] + random.normal(0, 0.08, 70)).tolist(), i) for i in range(400)]
    rows += [(400 + i, i % 3, rows[i % 5][2], i) for i in range(40)]
    rows += [(500, None, rows[0][2], 0), (501, 1, None, 0), (502, 1, [None] * 70, 0), (503, 2, [float("nan")] * 70, 0),
             (504, 2, [float("inf")] + [0.0] * 69, 0), (505, 3, [0.0] * 70, 0)]
    return rows


@pytest.mark.parametrize("at_once", [4096, 7])
def test_results_equal_a_search_over_all_pairs(spark, rows, at_once):
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("vector", hard_negatives.whole_numbers("embedding"))
    got = hard_negatives.mine(vectors.repartition(5), vectors.where("vec_id % 20 = 0"), at_once=at_once)
    want = expected(rows, set(range(0, 520, 20)))
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_intervals_hold_every_score(rows):
    random = np.random.default_rng(9)
    vectors = np.floor(256 * random.normal(0, 1, (300, 100)) * random.choice([0, 0.01, 1, 50], (300, 1)))
    anchors = hard_negatives.Anchors(np.arange(40), np.zeros(40, int), vectors[:40])
    low, high = anchors.intervals(hard_negatives.Codes.of(vectors, anchors.rotation))
    scores = vectors[:40] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()


def test_repeated_anchors_short_vectors_and_empty_input(spark):
    rows = [(0, 1, [1.0, 1.0, 0.5], 0), (0, 1, [1.0, 1.0, 0.5], 0), (1, 1, [1.0], 0), (2, 2, [0.9, 0.0, 0.0, 9.0], 0), (3, 1, [], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("vector", hard_negatives.whole_numbers("embedding"))
    got = hard_negatives.mine(vectors, vectors.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
    assert hard_negatives.mine(vectors.limit(0), vectors.limit(0)).count() == 0
    assert hard_negatives.mine(vectors, vectors.limit(0)).count() == 0
