"""Hard negatives against comparing every anchor with every row."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from estately.llm import hard_negatives
from estately.llm.hard_negatives import mine_hard_negatives, strassen


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    """``rows`` are (id, vector, label)."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label)
              and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in (r for r in usable if r[0] % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (49, 64, 51), (97, 101, 130), (200, 64, 300)])
def test_products_are_exact(shape):
    rnd = np.random.default_rng(1)
    a, b = rnd.integers(-1 << 25, 1 << 25, shape[:2]), rnd.integers(-1 << 25, 1 << 25, shape[1:])
    assert (strassen(a, b) == a @ b).all()


def test_mined_rows(spark, odd_dir):
    vectors = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet"))
    want = brute_force([(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()], 10)
    assert sorted(map(tuple, mine_hard_negatives(spark, vectors, F.col("id") % 10 == 0).collect())) == want and want


def test_blocks_tiles_ties_and_odd_rows(spark, monkeypatch):
    """Many equal vectors, several blocks of anchors, and rows that can't be compared."""
    monkeypatch.setattr(hard_negatives, "ANCHORS", 6)
    rnd = np.random.default_rng(2)
    rows = [(i, [1.0, 0.5, 0.25] if i % 3 == 0 else rnd.normal(size=3).tolist(), i % 4) for i in range(90)]
    rows += [(100, None, 1), (101, [1.0, None, 2.0], 1), (102, [1.0, math.nan, 0.0], 1), (103, [math.inf, 0.0, 0.0], 1),
             (104, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1), (105, [], 2), (106, [3.0], 2)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + rows[:5]], "vec_id long, embedding array<double>, label int, score string")
    got = mine_hard_negatives(spark, frame, F.col("id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)
    assert mine_hard_negatives(spark, frame.limit(0), F.col("id") % 5 == 0).count() == 0
