"""Hard negatives against a brute-force version."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docfold.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id long, score double, anchor string"


def brute_force(rows, is_anchor):
    """All rows of the result, from plain sums and sorts."""
    kept = [(k, [math.floor(256 * x) for x in v], y) for k, v, y in rows
            if k is not None and y is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, u, y in kept:
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(p * q for p, q in zip(u, v)), k, z) for k, v, z in kept)
        same = [(k, -s) for s, k, z in ranked if z == y and k != a][:5]
        for positive, top in same:
            near = [(k, -s) for s, k, z in ranked if z != y and 80 * top <= -100 * s <= 100 * top][:5]
            out += [(a, positive, r, k, top, s) for r, (k, s) in enumerate(near, 1)]
    return sorted(out)


def made_up_rows(n, dims, spread=0.3):
    draw = random.Random(3)
    centres = [[draw.gauss(0, spread) for _ in range(dims)] for _ in range(4)]
    rows = []
    for k in range(n):
        c = draw.choice(centres) if k % 3 else centres[0]
        # A third of the rows have one and the same vector.
        v = c if k % 3 == 0 else [float(np.float32(x + draw.gauss(0, spread / 3))) for x in c]
        rows.append((k, [float(np.float32(x)) for x in v], draw.randrange(4)))
    return rows


@pytest.mark.parametrize("dims, spread", [(64, 0.3), (13, 0.3), (8, 9e4)])
def test_equals_brute_force(spark, monkeypatch, dims, spread):
    monkeypatch.setattr(H, "BLOCK", 9)
    rows = made_up_rows(500, dims, spread)
    rows += [(600, None, 1), (700, [0.1] * dims, None), (None, [0.1] * dims, 1), (800, [math.nan] * dims, 1),
             (900, [math.inf] * dims, 2), (1000, [None] * dims, 2), (1100, [0.2] * 3, 1), (1200, [], 1)]
    rows = [(k, v and [x if x is None else float(np.float32(x)) for x in v], y) for k, v, y in rows]
    table = spark.createDataFrame([(*r, 1, 2.0, "x") for r in rows], SCHEMA)
    got = H.hard_negatives(table, F.col("vec_id") % 25 == 0)
    want = brute_force(rows, lambda k: k % 25 == 0)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_products_are_exact():
    draw = np.random.default_rng(1)
    rows, anchors = draw.integers(-300, 300, (50, 24)), draw.integers(-300, 300, (7, 24))
    got = H.inner_products(H.bit_planes(rows), H.subset_sums(anchors))
    assert (got == rows @ anchors.T).all()


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(k, [0.5, 0.5], 1, 1, 1.0, "") for k in range(1, 4)], SCHEMA)
    assert H.hard_negatives(table, F.col("vec_id") % 100 == 0).collect() == []
    assert H.hard_negatives(table, F.col("vec_id") == 1).collect() == []
    assert H.hard_negatives(table.limit(0), F.lit(True)).collect() == []
