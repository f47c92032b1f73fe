"""Hard negatives against a direct search over small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chanlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int, slice string"


def direct(rows, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, *_ in rows if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, v, label in usable:
        if anchor % 10:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), i, y) for i, w, y in usable if i != anchor))
        for p, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [(s, i) for s, i, y in scored if y != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(anchor, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(fits[:negatives])]
    return sorted(out)


def test_negatives_equal_a_direct_search(spark):
    rng = random.Random(3)
    vectors = [[rng.choice([-0.5, -0.25, 0.0, 0.3, 0.7]) for _ in range(11)] for _ in range(40)]
    rows = [(i, rng.choice(vectors), rng.randint(0, 2), 1, "x") for i in range(200)]
    nan, inf = float("nan"), float("inf")
    rows += [(300, None, 1, 1, "x"), (310, [nan] * 11, 1, 1, "x"), (320, [-inf] * 11, 1, 1, "x"), (330, vectors[0], None, 1, "x"), (340, [None] * 11, 1, 1, "x"), (350, [], 1, 1, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == direct(rows)


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [1, 300, 1 << 26])
def test_looked_up_scores_are_inner_products(largest):
    rng = np.random.default_rng(4)
    rows, anchors = rng.integers(-largest, largest + 1, (3000, 20)), rng.integers(-largest, largest + 1, (7, 20))
    planes = hard_negatives.bit_planes(rows)
    assert (hard_negatives.inner_products(hard_negatives.subset_sums(anchors, 3), planes) == anchors @ rows.T).all()
