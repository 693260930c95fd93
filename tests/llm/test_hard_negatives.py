"""Hard negatives against a brute-force version; all vectors are made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorflow.llm import hard_negatives
from floorflow.llm.hard_negatives import mine_hard_negatives, packed_products

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def brute_force(rows, positives=5, negatives=10):
    used = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in (i for i in used if i % 20 == 0):
        score = {i: sum(x * y for x, y in zip(used[a][1], v)) for i, (_, v) in used.items()}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if i != a and used[i][0] == used[a][0]][:positives]:
            near = [i for i in best if used[i][0] != used[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(5)]
    rows = []
    for k in range(700):
        label = draw.randrange(5)
        rows.append((k, label, [float(np.float32((c + draw.gauss(0, 1)) / 4)) for c in centres[label]], "x"))
    rows += [(700 + k, (k % 5), rows[40][2], None) for k in range(30)]  # ties
    odd = [None, [None] + rows[0][2][1:], [float("nan")] + rows[0][2][1:], [float("inf")] + rows[0][2][1:], [], [0.5]]
    rows += [(1000 + 20 * k, 1, v, None) for k, v in enumerate(odd)] + [(2000, None, rows[0][2], None), (2020, 99, rows[0][2], None)]
    return rows


@pytest.mark.parametrize("per_pass", [1 << 20, 100])
def test_negatives_equal_brute_force(spark, rows, monkeypatch, per_pass):
    monkeypatch.setattr(hard_negatives, "COMPONENTS_PER_PASS", per_pass)
    few = rows if per_pass > 1000 else rows[:150]
    table = spark.createDataFrame(few, SCHEMA).repartition(3)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    expected = brute_force(few)
    assert len(found) == len(expected) > 200 and set(found) == expected


def test_no_vectors_have_no_negatives(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(rows[:1] * 3 + [(None, 1, [1.0], "")], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [1, 100, 30_000, 2_000_000, 10**8])
def test_packed_products_are_exact(size):
    draw = np.random.default_rng(size)
    anchors, rows = draw.integers(-size, size + 1, (7, 12)), draw.integers(-size, size + 1, (11, 12))
    assert (packed_products(anchors.astype(float), rows.astype(float)) == anchors @ rows.T).all()
    assert (packed_products(anchors[:, :5].astype(float), -abs(rows).astype(float)) == anchors[:, :5] @ -abs(rows[:, :5]).T).all()


def test_products_beyond_64_bits_become_the_nearest_that_fits():
    assert packed_products(np.array([[1e30], [-1e30], [0.0]]), np.array([[1e9]])).ravel().tolist() == [2**63 - 1, -(2**63), 0]
