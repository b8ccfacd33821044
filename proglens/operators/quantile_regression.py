"""Linear quantile regression for many groups and quantiles at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.sources.store import cut_lineage

# The corner of the loss is rounded off over this width, in units of the target.
WIDTH = 0.02
STEPS = 10
# Share of the safe curvature that is used. Above a half every step lowers the loss; less curvature means longer steps.
CURVATURE = 0.55
# Keeps features that a group lacks, or that don't vary in it, at 0.
RIDGE = 1e-6


def _squares(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What a least-squares line and its spread need: x'x, x'y, y'y and the number of rows."""
    return np.concatenate([((n[:, None] * x).T @ x).ravel(), x.T @ (n * y), [n @ (y * y), n.sum()]])


def _terms(x: np.ndarray, y: np.ndarray, n: np.ndarray, b: np.ndarray, taus: np.ndarray) -> np.ndarray:
    """Curvature and slope of the rounded loss at `b`, for each quantile in a row.

    The curvature is that of a parabola that touches the loss here and lies above it elsewhere.
    """
    off = y[:, None] - x @ b.T
    half = np.tanh(off / (2 * WIDTH)) / 2
    above = 0.5 - half   # 0 far above the line, 1 far below
    curve = (n[:, None] * CURVATURE * np.where(np.abs(off) > 1e-9, half / np.where(off == 0, 1, off), 1 / (4 * WIDTH))).T @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    slope = (n[:, None] * (taus - above)).T @ x
    return np.concatenate([curve, slope], axis=1).ravel()


def fit_quantiles(rows: DataFrame, taus: Sequence[float], group: str = "cohort", target: str = "y", features: str = "x") -> dict[int, np.ndarray]:
    """Coefficients (a row per quantile) that predict each of `taus` from `features`, for each group.

    `group` is an integer, `target` has a spread of about 1, and `features` is an
    array of the same length in every row, with a constant 1 for an intercept.
    Rows with the same values are counted and fitted once.

    Each step minimizes parabolas above the check loss, whose corner is rounded off. It is
    one pass that adds up small matrices per group, in tasks first and then over all, so
    no group is ever brought together. The driver holds these sums and solves them; there
    should be no more than some thousand groups.
    """
    spark, taus = rows.sparkSession, np.array(taus)
    counted = cut_lineage(rows.groupBy(group, target, features).agg(F.count(F.lit(1)).cast("double").alias("n")))
    if counted.isEmpty():
        return {}
    size = len(counted.select(features).first()[0])

    def sums(terms: Callable[..., np.ndarray]) -> dict[int, np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[int, np.ndarray] = {}
            for batch in batches:
                own, y, n = (batch.column(i).to_numpy() for i in (0, 1, 3))
                x = batch.column(2).flatten().to_numpy().reshape(len(own), -1)
                for g in np.unique(own).tolist():
                    at = own == g
                    found[g] = found.get(g, 0) + terms(g, x[at], y[at], n[at])
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array([s.tolist() for s in found.values()], pa.list_(pa.float64()))],
                                             ["g", "terms"])

        parts = counted.select(F.col(group).cast("long"), F.col(target).cast("double"), features, "n").mapInArrow(add_up, "g long, terms array<double>")
        total = vector_to_array(Summarizer.sum(array_to_vector("terms")))
        return {g: np.array(t) for g, t in parts.groupBy("g").agg(total).collect()}

    def solve(curve: np.ndarray, slope: np.ndarray) -> np.ndarray:
        scale = np.trace(curve, axis1=-2, axis2=-1)[..., None, None] + 1e-9
        return np.linalg.solve(curve + RIDGE * scale * np.eye(size), slope[..., None])[..., 0]

    # Start from the least-squares line, shifted as normal errors would have it.
    lines = {}
    for g, s in sums(lambda g, x, y, n: _squares(x, y, n)).items():
        xx, xy, (yy, n) = s[:size * size].reshape(size, size), s[size * size:-2], s[-2:]
        line = solve(xx, xy)
        spread = np.sqrt(max(0.0, yy - 2 * line @ xy + line @ xx @ line) / n)
        lines[g] = np.tile(line, (len(taus), 1))
        lines[g][:, 0] += [spread * NormalDist().inv_cdf(t) for t in taus]
    for _ in range(STEPS):
        shared = spark.sparkContext.broadcast(lines)
        moved = {}
        for g, s in sums(lambda g, x, y, n, shared=shared: _terms(x, y, n, shared.value[g], taus)).items():
            s = s.reshape(len(taus), -1)
            moved[g] = lines[g] + solve(s[:, :size * size].reshape(-1, size, size), s[:, size * size:])
        lines = moved
    return lines
