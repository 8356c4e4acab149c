"""Hard negatives against a search that scores every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def every_pair(rows, every=10, positives=5, negatives=3):
    whole = {}
    for i, label, x, _ in sorted((r for r in rows if None not in r[:3] and None not in r[2] and np.isfinite(r[2]).all()), key=lambda r: r[:3]):
        whole.setdefault(i, (label, [math.floor(256 * c) for c in x]))
    out = []
    for a, (label, x) in whole.items():
        if a % every:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in whole.items() if i != a)
        for score, i, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:negatives]
            out += [(a, i, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return sorted(out)


def made_up_vectors():
    """Invented vectors: groups of close ones, copies under other ids and labels, zeros, odd rows."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(12)] + rng.normal(size=16) * rng.choice([0.02, 0.3, 1])).tolist(), "clash") for i in range(700)]
    rows += [(1000 + i, i % 3, rows[40][2], None) for i in range(300)]
    rows += [(2000 + i, i % 2, [0.0] * 16, None) for i in range(12)]
    rows += [(3000, None, [1.0] * 16, None), (3010, 1, None, None), (3020, 1, [1.0, None], None), (3030, 1, [math.nan] * 16, None),
             (3040, 1, [math.inf] * 16, None), (None, 1, [1.0] * 16, None), (3050, 1, [], None), (3060, 2, [9.0, -3.0], None), (3070, 9, [5.0] * 16, None)]
    return rows + [rows[10], (20, 0, [0.5] * 16, None)]


def mined(spark, rows, **more):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return sorted(map(tuple, mining.hard_negatives(df, F.col("vec_id") % 10 == 0, **more).collect()))


def test_same_as_scoring_every_pair(spark):
    rows = made_up_vectors()
    assert mined(spark, rows) == every_pair(rows)


def test_small_blocks(spark, monkeypatch):
    for name, size in (("BLOCK", 90), ("ANCHORS", 30), ("WINDOW", 8)):
        monkeypatch.setattr(mining, name, size)
    rows = made_up_vectors()
    assert mined(spark, rows) == every_pair(rows)


def test_scores_beyond_the_fraction_of_a_float(spark):
    rng = np.random.default_rng(1)
    for size in (1e4, 1e6):
        rows = [(i, i % 2, (rng.normal(size=5) * size).tolist(), None) for i in range(60)]
        assert mined(spark, rows) == every_pair(rows)
    assert mined(spark, [(i, i % 2, [1e200 * (i + 1)], None) for i in range(30)]) == []


def test_empty_table_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, F.lit(True)).count() == 0
    assert mining.hard_negatives(spark.createDataFrame(made_up_vectors()[:50], SCHEMA), F.lit(None).cast("boolean")).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(3)
    for spread in (0.01, 0.5, 5):
        vectors = np.floor((rng.normal(size=6) + rng.normal(size=(400, 6)) * spread) * 256)
        angles = mining.angles_to(rng.normal(size=(4, 6)), vectors).astype(np.float32)
        sizes = np.linalg.norm(vectors, axis=1)
        start = np.arange(0, 400, 20)
        low, high = mining.score_bounds(angles, sizes, np.minimum.reduceat(angles, start), np.maximum.reduceat(angles, start),
                                        np.minimum.reduceat(sizes, start), np.maximum.reduceat(sizes, start))
        scores = (vectors @ vectors.T).reshape(400, 20, 20)
        assert (low <= scores.min(2)).all() and (scores.max(2) <= high).all()
