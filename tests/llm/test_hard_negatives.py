"""Mined negatives against sorting all rows for every anchor."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm import hard_negatives


def mined_by_hand(rows, chosen):
    sound = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            sound[i] = ([math.floor(256 * x) for x in v], label)
    result = set()
    for anchor in filter(chosen, sound):
        vector, label = sound[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, (v, own) in sound.items() if i != anchor and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, i) for s, i, own in scored if own != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            result |= {(anchor, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(fits[:3], 1)}
    return result


@pytest.mark.parametrize(("tile", "block"), [(8192, 2048), (150, 7)])
def test_mined_rows_equal_a_full_comparison(spark, tile, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] + rng.normal(scale=0.8, size=12)).tolist() for i in range(700)]
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(700 + i, vectors[9], i % 2) for i in range(150)]
    rows += [(900, None, 1), (901, [], 1), (902, [1.0] * 11 + [None], 1), (903, [float("nan")] * 12, 1), (904, vectors[0], None), (None, vectors[0], 1)]
    rows += [(910, [0.0] * 12, 2), (920, [1.0, 2.0], 1), (921, [1.0, 1.9], 1), (922, [0.8, 1.5], 0)]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, rows[20]]], "vec_id long, embedding array<double>, label int, anchor string")
    found = hard_negatives.mine(table, F.col("vec_id") % 20 == 0, tile_rows=tile, anchor_rows=block)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == mined_by_hand(rows, lambda i: i % 20 == 0)


def test_box_limits_hold_for_every_row_inside():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(1000, 8)) * 256)
    tree = hard_negatives.RTree(np.arange(1000), rng.integers(0, 3, 1000), vectors)
    lower, upper = tree.limits(vectors[:5])
    for query, least, most in zip(vectors, lower, upper):
        scores = tree.vectors @ query
        for leaf in range(len(least)):
            inside = scores[leaf * 64 : leaf * 64 + 64]
            assert least[leaf] <= inside.min() and inside.max() <= most[leaf]


def test_without_anchors_or_rows_nothing_is_mined(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine(table, F.lit(False)).collect() == []
    assert hard_negatives.mine(table.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.mine(table, F.lit(True)).collect() == []
