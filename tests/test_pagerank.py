"""The random walk stays on the executors."""

import numpy as np

from proglens.operators import graph
from tests.support import record_stored


def test_no_iteration_broadcasts(spark, monkeypatch):
    stored = record_stored(monkeypatch, graph)
    edges = spark.createDataFrame([(0, 1, 1), (0, 1, 2), (0, 2, 1), (1, 2, 5), (3, 0, 1)], "src long, dst long, weight long")
    got = dict(graph.weighted_pagerank(edges, tol=1e-5).collect())
    # Node 2 has no way out and spreads its score over all.
    steps = np.array([[0, 0.75, 0.25, 0], [0, 0, 1, 0], [0.25] * 4, [1, 0, 0, 0]])
    assert np.allclose([got[i] for i in range(4)], np.linalg.solve(np.eye(4) - 0.85 * steps.T, [0.15 / 4] * 4), atol=1e-4)
    assert stored and not any("Broadcast" in plan for plan, _ in stored)
