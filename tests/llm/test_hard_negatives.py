"""Hard negatives against a comparison of every pair, on small rows made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointlake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string"


def every_pair(rows, is_anchor, positives, negatives, least, most):
    usable = [(key, label, [math.floor(256 * x) for x in vector]) for key, label, vector in rows
              if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)]
    order = lambda found: sorted(found, key=lambda f: (-f[1], math.inf if f[0] is None else f[0]))
    out = []
    for key, label, vector in usable:
        if key is None or not is_anchor(key):
            continue
        scored = [(k, sum(a * b for a, b in zip(vector, v)), own) for k, own, v in usable
                  if k != key and len(v) == len(vector)]
        for near, high, _ in order(s for s in scored if s[2] == label)[:positives]:
            inside = (s for s in scored if s[2] != label and least * high <= 100 * s[1] <= most * high)
            out += [(key, near, rank, far, high, score) for rank, (far, score, _) in enumerate(order(inside)[:negatives], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("least, most, wanted", [(80, 100, 5), (-50, 95, 2)])
def test_results_are_those_of_comparing_every_pair(spark, least, most, wanted):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12)) * 0.3
    rows = [(n, n % 4, [float(np.float32(x)) for x in centres[n % 2] + rng.normal(size=12) * 0.1]) for n in range(400)]
    rows += [(n + 400, rows[n][1], rows[n][2]) for n in range(60)]  # equal vectors under other keys
    rows += [rows[20]] * 3 + [rows[21]] * 9 + [(40, 3, rows[1][2])]  # repeated rows and a repeated key
    rows += [(500, None, rows[0][2]), (520, 1, None), (540, 1, []), (560, 1, [float("nan")] * 12), (580, 1, [None] * 12),
             (600, 1, [float("inf")] * 12), (620, 1, [1.0, 2.0]), (621, 1, [1.0, 1.0]), (622, 2, [1.0, 1.0]),
             (640, 1, [0.0] * 12), (None, 2, rows[2][2])]
    vectors = spark.createDataFrame([(*r, "clashing") for r in rows], SCHEMA).repartition(5)
    found = hard_negatives(vectors, F.col("vec_id") % 20 == 0, positives=wanted, negatives=wanted, least=least, most=most,
                           block=7, tile=100)
    assert found.columns == ["anchor", "positive", "rank", "negative", "positive_score", "negative_score"]
    got = sorted((tuple(r) for r in found.collect()), key=str)
    assert got == every_pair(rows, lambda key: key % 20 == 0, wanted, wanted, least, most)
    assert len(got) > 100


def test_without_rows_or_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, F.lit(True)).collect() == []
    some = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 1, [1.0], "x")], SCHEMA)
    assert hard_negatives(some, F.lit(False)).collect() == []
    assert hard_negatives(some, F.lit(True)).collect() == []
