"""Shared audiences against a direct computation over all pairs of channels."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chanlake.operators import audiences as audiences_module
from chanlake.operators.audiences import audience_overlap, count_pairs

SCHEMA = "channel_id string, comment_author string, harvest_id string"


def test_overlaps_equal_all_pairs(spark):
    # Made up for the test: one author writes in every channel, some audiences are tiny, some nested.
    rng = random.Random(8)
    audiences = {f"c{i}": {"everywhere"} | {f"a{rng.randrange(400)}" for _ in range(rng.choice([0, 3, 9, 10, 19, 60, 150]))} for i in range(60)}
    audiences |= {"C1": set(audiences["c1"]), "limit a": {"only"} | {f"x{i}" for i in range(10)}, "limit b": {"only"} | {f"y{i}" for i in range(9)}}
    rows = [(c, a, h) for c, seen in audiences.items() for a in seen for h in ("h1", "h2")] + [("c1", None, "h1"), ("nobody", None, "h1"), (None, "everywhere", "h1")]
    frame = spark.createDataFrame(rows, SCHEMA)
    for percent in (5, 30, 100):
        expected = set()
        for a, b in combinations(sorted(audiences), 2):
            x, y = audiences[a], audiences[b]
            if 100 * len(x & y) >= percent * len(x | y):
                expected.add((a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y)))
        got = [tuple(r) for r in audience_overlap(spark, frame, percent / 100).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
        assert ("limit a", "limit b", 11, 10, 1, 0.05) in expected or percent > 5


def test_no_comments_and_no_limit(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audience_overlap(spark, empty).count() == 0
    with pytest.raises(ValueError):
        audience_overlap(spark, empty, 0)


def test_pairs_across_blocks(spark, monkeypatch):
    # Made up for the test: three authors write in every channel, the others in a few.
    rng = random.Random(5)
    audiences = {f"c{i}": {"x", "y", "z"} | {f"a{rng.randrange(90)}" for _ in range(rng.randrange(40))} for i in range(50)}
    frame = spark.createDataFrame([(c, a, "h") for c, seen in audiences.items() for a in seen], SCHEMA)
    monkeypatch.setattr(audiences_module, "BLOCK_CHANNELS", 7)
    got = [tuple(r)[:5] for r in audience_overlap(spark, frame, 0.2).collect()]
    pairs = [(a, b, len(audiences[a]), len(audiences[b]), len(audiences[a] & audiences[b])) for a, b in combinations(sorted(audiences), 2)]
    expected = {(a, b, x, y, n) for a, b, x, y, n in pairs if n / (x + y - n) >= 0.2}
    assert len(got) == len(set(got)) and set(got) == expected


def test_pairs_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(audiences_module, "PAIRS_AT_ONCE", 5)
    x, y = [[0, 3], [1], [2, 0, 1]], [[4, 0, 1], [2], [0, 4]]
    expected = np.zeros((4, 5), int)
    for a, b in zip(x, y, strict=True):
        expected[np.ix_(a, b)] += 1
    cells = [pa.array(c, pa.list_(pa.int32())) for c in (x, y)]
    assert (count_pairs(np.zeros((0, 0), np.int32), *cells) == expected).all()
