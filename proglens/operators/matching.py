"""Pairing treated rows with similar untreated ones, none of which is used twice."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.operators.scan import number_within
from proglens.sources.store import cut_lineage

_MOVES = ["score", "other", "first", "other_first", "n"]


def nearest_first(treated: dict[int, int], controls: dict[int, int], caliper: int) -> Iterator[tuple[int, int, int, int, int]]:
    """How many rows of which two scores are paired, given the rows per score on both sides.

    Yields both scores, the first place taken at each, and the number of pairs.
    Equal scores are paired first, then those one point apart, and so on. Every
    other score looks upwards first, so that matches are not lower on the whole.
    """
    used, taken = dict.fromkeys(treated, 0), dict.fromkeys(controls, 0)
    for distance in range(caliper + 1):
        for side in (1, -1):
            for score in sorted(treated):
                other = score + distance * (side if score % 2 else -side)
                if other in controls and (n := min(treated[score] - used[score], controls[other] - taken[other])):
                    yield score, other, used[score], taken[other], n
                    used[score] += n
                    taken[other] += n


def _match_once(treated: DataFrame, controls: DataFrame, caliper: int) -> DataFrame:
    """Pairs (id, wave, match_id) of rows (id, wave, stratum, score) of one wave."""
    both = treated.withColumn("treated", F.lit(True)).unionByName(controls.withColumn("treated", F.lit(False)))
    rows = cut_lineage(number_within(both, ["treated", "stratum", "score"], "id", "place"))

    def plan(counts: pd.DataFrame) -> pd.DataFrame:
        sides = [dict(zip(side["score"].tolist(), side["count"].tolist(), strict=True))
                 for side in (counts[counts["treated"]], counts[~counts["treated"]])]
        return pd.DataFrame(list(nearest_first(*sides, caliper)), columns=_MOVES, dtype="int64").assign(stratum=counts["stratum"].iloc[0])

    moves = rows.groupBy("stratum", "treated", "score").count().groupBy("stratum") \
        .applyInPandas(plan, ", ".join(f"{c} long" for c in _MOVES) + ", stratum string")
    offset = F.col("place") - F.col("first")
    wanted = rows.where("treated").join(moves, ["stratum", "score"]).where((offset >= 0) & (offset < F.col("n"))).select(
        "id", "wave", "stratum", F.col("other").alias("score"), (F.col("other_first") + offset).alias("place"))
    offered = rows.where("NOT treated").select("stratum", "score", "place", F.col("id").alias("match_id"))
    return wanted.join(offered, ["stratum", "score", "place"]).select("id", "wave", "match_id")


def match_without_replacement(treated: DataFrame, controls: DataFrame, key: str, wave: str, exact: Sequence[str], score: str,
                              caliper: int) -> DataFrame:
    """All treated rows with `match_id`: the key of a control of the same wave and `exact` values, at most `caliper` points away.

    Each side has one row per key and wave; `score` is a whole number. Nulls
    in `exact` equal each other; a row without a score or wave has no match. A
    control may be on offer in several waves, such as years, but is used once:
    earlier waves choose first. A row stays without a match only if no suitable
    control is left. Among equal scores a hash of the key decides, so the pairs
    do not depend on how the rows are partitioned.

    No candidate pairs are formed. Rows are counted per stratum and score, the
    counts say which places at one score go to which places at another, and an
    equality join finds the rows at these places. A task holds the counts of one
    stratum, a row per score; the driver holds the list of waves.
    """
    def narrow(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).alias("id"), F.col(wave).alias("wave"), F.to_json(F.struct(wave, *exact)).alias("stratum"),
                         F.col(score).cast("long").alias("score")).dropna()

    asking, offered = narrow(treated), narrow(controls)
    pairs = asking.select("id", "wave", F.col("id").alias("match_id")).limit(0)
    for (now,) in sorted(asking.select("wave").distinct().collect()):
        free = offered.where(F.col("wave") == now).join(pairs.select(F.col("match_id").alias("id")), "id", "left_anti")
        pairs = pairs.unionByName(cut_lineage(_match_once(asking.where(F.col("wave") == now), free, caliper)))
    return treated.drop("match_id").join(pairs.withColumnsRenamed({"id": key, "wave": wave}), [key, wave], "left")
