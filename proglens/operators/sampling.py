"""Exact-size stratified sampling without sorting whole strata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Spare candidates drawn beyond the target, as a multiple of its square root, plus a floor.
_SPARE_SIGMAS = 4.0
_SPARE_FLOOR = 8


def _uniform(key: str, seed: int):
    """A reproducible uniform value in [0, 1) per key (hash of key and seed)."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def stratified_sample(df: DataFrame, strata: Sequence[str], key: str, rate: float, seed: int) -> DataFrame:
    """Exactly max(1, ceil(rate * N)) distinct rows per stratum, each row equally likely.

    Every row gets a hashed uniform value; a stratum's sample is its k rows
    with the smallest values. To avoid sorting large strata, a first pass keeps
    only rows under a threshold that yields about k plus a few spare rows;
    strata that fall short are redrawn over all their rows. The same seed
    gives the same sample.
    """
    strata = list(strata)
    rows = df.dropDuplicates([key]).withColumn("_u", _uniform(key, seed))
    sizes = rows.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(rate))).cast("long")
    spare = F.lit(_SPARE_SIGMAS) * F.sqrt(k.cast("double")) + F.lit(_SPARE_FLOOR)
    targets = sizes.select(*strata, k.alias("_k"), F.least(F.lit(1.0), (k + spare) / F.col("_n")).alias("_thr"))
    with_t = rows.join(targets, strata)
    cand = with_t.where(F.col("_u") < F.col("_thr"))
    w = Window.partitionBy(*strata).orderBy("_u", key)
    ranked = cand.withColumn("_r", F.row_number().over(w)).withColumn(
        "_got", F.count(F.lit(1)).over(Window.partitionBy(*strata)))
    first = ranked.where((F.col("_got") >= F.col("_k")) & (F.col("_r") <= F.col("_k")))
    short = ranked.where(F.col("_got") < F.col("_k")).select(*strata).distinct()
    redo = with_t.join(short, strata, "left_semi").withColumn("_r", F.row_number().over(w)) \
        .where(F.col("_r") <= F.col("_k"))
    cols = df.columns
    return first.select(*cols).unionByName(redo.select(*cols))
