"""Counts with noise that protects each person, made to add up along a hierarchy."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from random import Random, SystemRandom

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proglens.sources.store import cut_lineage

# A person whose records change leaves one cell of a tier and enters another.
SENSITIVITY = 2


def _decays(random: Random, numerator: int, denominator: int) -> bool:
    """True with probability exp(-numerator / denominator), for a ratio of at most 1."""
    k = 1
    while random.randrange(denominator * k) < numerator:
        k += 1
    return k % 2 == 1


def discrete_laplace(random: Random, scale: Fraction) -> int:
    """A whole number x with probability in proportion to exp(-|x| / scale).

    Drawn with integers alone (Canonne, Kamath and Steinke, 2020), since gaps
    between floating-point numbers would give the true count away.
    """
    while True:
        rest = random.randrange(scale.numerator)
        if not _decays(random, rest, scale.numerator):
            continue
        whole = 0
        while _decays(random, 1, 1):
            whole += 1
        size, negative = (rest + whole * scale.numerator) // scale.denominator, random.randrange(2)
        if size or not negative:
            return -size if negative else size


def _with_noise(scale: Fraction) -> Callable[[Column], Column]:
    def add(counts: pd.Series) -> pd.Series:
        random = SystemRandom()
        return counts + [discrete_laplace(random, scale) for _ in range(len(counts))]
    return F.pandas_udf(add, "long").asNondeterministic()


def measure_tiers(cells: DataFrame, by: str, path: Sequence[str], count: str, budget: Fraction) -> DataFrame:
    """Noisy totals (`noisy`) per `by` of all units; `depth` says how many columns of `path` name a unit.

    Every person is in at most one of `cells`, and which cells there are must not
    depend on the people. The tiers share `budget` equally. The noise comes from
    the operating system, so there is no seed to keep secret, and it is stored
    before anything reads it: a repeated task never shows a second draw.
    """
    scale = SENSITIVITY * (len(path) + 1) / budget
    totals = cells.groupingSets([[by, *path[:depth]] for depth in range(len(path) + 1)], by, *path).agg(
        (len(path) - sum(F.grouping(c) for c in path)).cast("int").alias("depth"), F.sum(count).alias("_true"))
    return cut_lineage(totals.select(by, *path, "depth", _with_noise(scale)("_true").alias("noisy")))


def reconcile(measured: DataFrame, by: str, path: Sequence[str]) -> DataFrame:
    """Whole numbers `n` close to the noisy totals in which the parts of every unit add up to it exactly.

    Least squares on a tree (Hay et al., 2010). Upwards, a unit's own measurement
    and the sum of its parts are weighted by their variances. Downwards, what the
    parts lack is shared out by variance, and running totals are rounded instead of
    single values. Only noisy numbers are read, so this costs no privacy.
    Windows run over the direct parts of one unit, never over people.
    """
    tier = lambda depth: measured.where(F.col("depth") == depth).select(by, *path[:depth], "noisy")
    tiers = [tier(len(path)).withColumns({"estimate": F.col("noisy").cast("double"), "variance": F.lit(1.0)})]
    for depth in reversed(range(len(path))):
        keys = [by, *path[:depth]]
        parts = tiers[0].groupBy(*keys).agg(F.sum("estimate").alias("parts"), F.sum("variance").alias("spread"))
        own = F.col("spread") / (F.col("spread") + 1)
        tiers.insert(0, tier(depth).join(parts, keys).withColumns({"estimate": own * F.col("noisy") + (1 - own) * F.col("parts"), "variance": own}))

    above = tiers[0].select(by, F.round("estimate").cast("long").alias("n"))
    result = above.withColumn("depth", F.lit(0))
    for depth, unit in enumerate(path, 1):
        keys = [by, *path[:depth - 1]]
        siblings = Window.partitionBy(*keys).orderBy(unit)
        so_far, whole = (siblings.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
        lacking = F.col("_total") - F.sum("estimate").over(whole)
        running = F.sum("estimate").over(so_far) + lacking * F.sum("variance").over(so_far) / F.sum("variance").over(whole)
        above = tiers[depth].join(above.withColumnRenamed("n", "_total"), keys).withColumn("_upto", F.round(running).cast("long")) \
            .select(*keys, unit, (F.col("_upto") - F.lag("_upto", 1, 0).over(siblings)).alias("n"))
        result = result.unionByName(above.withColumn("depth", F.lit(depth)), allowMissingColumns=True)
    return result.select(by, *path, "depth", "n")
