"""The neighbour search where profiles crowd."""

import math
import random

from proglens.operators import neighbors
from tests.support import record_stored


def test_crowded_profiles_keep_few_candidates(spark, monkeypatch):
    draw, k = random.Random(5), 5
    points = [(i, *[0.25 + draw.gauss(0, 0.002 if i % 50 else 0.05) for _ in range(4)]) for i in range(400)]
    stored = record_stored(monkeypatch, neighbors)
    got = neighbors.knn(spark.createDataFrame(points, "id long, a double, b double, c double, d double"), "id", list("abcd"), k)
    nearest = lambda p: sorted((math.dist(p[1:], q[1:]), q[0]) for q in points if q is not p)[:k]
    assert {r[:3] for r in got.collect()} == {(p[0], rank, other) for p in points for rank, (_, other) in enumerate(nearest(p), 1)}
    assert sum(rows.count() for _, rows in stored if "distance" in rows.columns) <= len(points) * (k + 1)
