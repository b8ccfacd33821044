"""Proportional-hazards regression: how several factors together change the rate of an event."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.sources.store import cut_lineage

STEPS = 80
# Newton steps shorter than this, in spreads of the factors, end the search.
TOLERANCE = 1e-7
# Curvature per event below which the likelihood counts as flat in some direction.
FLAT = 1e-9


@dataclass(frozen=True)
class Hazards:
    """Coefficients and their covariance, in the order of the factors; both None without a single finite maximum."""
    n_rows: int
    n_events: int
    coefficients: np.ndarray | None = None
    covariance: np.ndarray | None = None


def _likelihood(cells: DataFrame, b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The log partial likelihood at `b`, its slope and its negated curvature; -inf where the sums overflow."""
    x = [F.col(f"x{i}") for i in range(len(b))]
    pairs = list(combinations_with_replacement(range(len(b)), 2))
    weight = F.col("n") * F.exp(sum(c * float(v) for c, v in zip(x, b, strict=True)))
    mean = lambda value: F.try_divide(F.sum(weight * value), F.sum(weight))
    sets = cells.groupBy("risk_set").agg(
        F.sum("events").alias("events"), F.log(F.sum(weight)).alias("log_sum"),
        F.array(*[F.sum(F.col("events") * c) for c in x]).alias("seen"), F.array(*map(mean, x)).alias("mean"),
        F.array(*[mean(x[i] * x[j]) for i, j in pairs]).alias("moment")).where("events > 0")
    events, seen, means = F.col("events"), F.col("seen"), F.col("mean")
    total = sets.agg(
        F.sum(events * F.coalesce("log_sum", F.lit(float("inf")))),
        F.array(*[F.sum(seen[i]) for i in range(len(b))]), F.array(*[F.sum(events * means[i]) for i in range(len(b))]),
        F.array(*[F.sum(events * (F.col("moment")[k] - means[i] * means[j])) for k, (i, j) in enumerate(pairs)])).first()
    observed, expected, spread = (np.array(values, float) for values in total[1:])
    information = np.zeros((len(b), len(b)))
    information[np.triu_indices(len(b))] = spread
    information += np.triu(information, 1).T
    value = observed @ b - total[0]
    return value if np.isfinite(value) and np.isfinite(spread).all() else -np.inf, observed - expected, information


def fit_hazards(rows: DataFrame, risk_set: str, event: str, factors: Sequence[str]) -> Hazards:
    """Maximize the partial likelihood in which every event competes with all rows of its risk set.

    A row is one subject at one time at risk; tied events share the whole set
    (Breslow's rule). Rows with a null in any of the named columns are left out.
    There is no single finite maximum without events, if a factor does not vary
    or follows from the others, or if the factors tell events from other rows perfectly.

    Equal rows are counted once and stored. Each Newton step is one aggregation
    that adds up inside tasks first, so no risk set is brought together, and the
    driver receives one row.
    """
    names = [f"x{i}" for i in range(len(factors))]
    named = rows.select(F.col(risk_set).alias("risk_set"), F.col(event).alias("event"),
                        *[F.col(c).cast("double").alias(x) for c, x in zip(factors, names, strict=True)]).dropna()
    cells = cut_lineage(named.groupBy("risk_set", *names).agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("events")))
    n_rows, n_events, centre, spread = cells.agg(
        F.sum("n"), F.sum("events"), F.array(*map(F.avg, names)), F.array(*map(F.stddev_pop, names))).first()
    undetermined = Hazards(n_rows or 0, n_events or 0)
    if not n_events or not all(spread):
        return undetermined
    cells = cells.withColumns({x: (F.col(x) - m) / s for x, m, s in zip(names, centre, spread, strict=True)})
    spread = np.array(spread)

    b = np.zeros(len(names))
    value, slope, information = _likelihood(cells, b)
    share = 1.0
    for _ in range(STEPS):
        if np.linalg.eigvalsh(information)[0] < FLAT * n_events:
            break
        step = np.linalg.solve(information, slope)
        if np.abs(step).max() < TOLERANCE:
            return Hazards(n_rows, n_events, (b + step) / spread, np.linalg.inv(information) / np.outer(spread, spread))
        tried = _likelihood(cells, b + share * step)
        if tried[0] >= value - 1e-12 * (abs(value) + 1):
            b, share, (value, slope, information) = b + share * step, 1.0, tried
        else:
            share /= 2
    return undetermined
