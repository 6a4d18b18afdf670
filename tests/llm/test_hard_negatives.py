"""Hard negatives against a comparison of all pairs, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives
from tessera.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, windows string"


def by_all_pairs(rows, anchors):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in anchors & whole.keys():
        label, vector = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items()
                        if i != a and len(v) == len(vector))
        for positive, p, _ in [x for x in scored if x[2] == label][:5]:
            fit = [x for x in scored if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive][:5]
            out |= {(a, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fit, 1)}
    return out


def mined(spark, rows, anchors):
    df = spark.createDataFrame([(i, v, label, 1.0, "made up") for i, v, label in rows], SCHEMA)
    found = mine_hard_negatives(df.withColumn("asks", F.col("vec_id").isin(list(anchors))), "asks").collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def near_vectors(rng, count, copies=1):
    centres = rng.normal(size=(5, 8))
    points = (centres[rng.integers(5, size=count)] + rng.normal(size=(count, 8)) * 0.3).round(1)
    points[:copies] = points[0]
    return [row.tolist() for row in points.astype(np.float32)]


@pytest.mark.parametrize("copies", [1, 150])
def test_equals_all_pairs(spark, monkeypatch, copies):
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK_ROWS", 60)
    rng = np.random.default_rng(copies)
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(near_vectors(rng, 400, copies))]
    anchors = set(range(0, 400, 20))
    assert mined(spark, rows, anchors) == by_all_pairs(rows, anchors) != set()


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [1.0, 2.0], 1), (2, [1.0, 1.9], 1), (3, [1.0, 1.9], 2), (4, [1.0, 1.9], 2), (5, None, 1), (6, [1.0, None], 2),
            (7, [nan, 1.0], 2), (8, [1.0, inf], 1), (9, [1.0, 2.0], None), (10, [], 1), (11, [1.0, 2.0, 3.0], 2), (12, [0.0, 0.0], 1),
            (13, [-1.0, -2.0], 2), (14, [0.0, 0.0], 3)]
    anchors = {i for i, _, _ in rows}
    assert mined(spark, rows, anchors) == by_all_pairs(rows, anchors) != set()
    assert mined(spark, rows + rows, anchors) == by_all_pairs(rows, anchors)
    assert mined(spark, [], {1}) == set()


def test_search_stops_early_where_it_can():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-100, 100, size=(5000, 4))
    vectors[17] = [500, -500, 500, 0]
    lists = SortedLists(np.arange(5000), np.zeros(5000, np.int64), vectors)
    read = []
    lists.scores = lambda anchor, rows, scores=lists.scores: (read.append(len(rows)), scores(anchor, rows))[1]
    best, = lists.best(np.array([1, -1, 1, 0]), np.ones(5000, bool), np.array([-10**9]), np.array([10**9]), 1)
    assert best.tolist() == [[17, 1500]] and sum(read) < 100


@pytest.mark.parametrize("allowed_rows", [0, 3, 5000])
def test_last_rows_are_scored_without_reading_on(allowed_rows):
    class CountedOrders:
        def __init__(self, orders):
            self.orders, self.read = orders, 0

        def __getitem__(self, place):
            part = self.orders[place]
            self.read += part.size
            return part

    rng = np.random.default_rng(4)
    vectors = rng.integers(-100, 100, size=(5000, 48))
    anchor, allowed = vectors[0], np.arange(5000) < allowed_rows
    lists = SortedLists(np.arange(5000), np.zeros(5000, np.int64), vectors)
    lists.orders = CountedOrders(lists.orders)
    best, = lists.best(anchor, allowed, np.array([-10**9]), np.array([10**5]), 5)
    scores = vectors @ anchor
    want = sorted((-scores[i], i) for i in np.flatnonzero(allowed) if scores[i] <= 10**5)[:5]
    assert [(-score, row) for row, score in best.tolist()] == want
    assert lists.orders.read < vectors.size / 2
