"""Distribution statistics computed from counts per distinct value.

Scale scores take a few hundred distinct values per year and grade, so exact
percentiles and ranks are computed from a (group, value) -> count table.
Windows then run over distinct values only, never over a whole group of
students, and the big side joins back on the group and value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct value: _k rows, _below rows with a smaller value, _n rows in the group."""
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_k"))
    ordered = Window.partitionBy(*groups).orderBy(value)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    return counts.select(*groups, value, "_k",
                         F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_below"),
                         F.sum("_k").over(whole).alias("_n"))


def nearest_rank_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Per group, for each name -> p: the smallest value with at least p% of values <= it.

    Nearest rank, no interpolation: the value at 1-based position ceil(p * n / 100).
    """
    vc = value_counts(df, groups, value)
    aggs = []
    for name, p in percents.items():
        rank = F.ceil(F.col("_n") * F.lit(p) / F.lit(100))
        reaches = (F.col("_below") + F.col("_k")) >= F.greatest(rank, F.lit(1))
        aggs.append(F.min(F.when(reaches, F.col(value))).alias(name))
    return vc.groupBy(*groups).agg(*aggs)


def midrank_percentile(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Add n_peers and peer_pct: 100 * (lower + (equal - 1) / 2) / (n - 1), rounded half up.

    The student itself is excluded from the equal count; 50 for a group of one.
    Integer arithmetic keeps the half-up rounding exact.
    """
    vc = value_counts(df, groups, value)
    num = F.lit(100) * (F.lit(2) * F.col("_below") + F.col("_k") - 1)  # twice the numerator
    den = F.lit(2) * (F.col("_n") - 1)
    pct = F.when(F.col("_n") <= 1, F.lit(50)).otherwise(
        ((F.lit(2) * num + den) / (F.lit(2) * den)).cast("long"))
    ranks = vc.select(*groups, value, F.col("_n").alias("n_peers"), pct.cast("int").alias("peer_pct"))
    return df.join(ranks, [*groups, value])
