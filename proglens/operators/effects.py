"""Separating what groups add to a value from who belongs to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.sources.store import cut_lineage

# The search ends when what is left to explain has shrunk to this part.
TOLERANCE = 1e-11


def crossed_effects(records: DataFrame, member: str, group: str, value: str, member_pull: float, group_pull: float) -> DataFrame:
    """One effect per group: group, n_records, n_members, mean_value, effect.

    Every member i has an effect a_i and every group j an effect b_j. They minimize the sum
    of (value - a_i - b_j)^2 over all records, plus member_pull times all a_i^2 and
    group_pull times all b_j^2, so small groups are drawn towards 0. Members who change
    groups tell the two apart. All three columns must not be null.

    Members are solved for in terms of the groups, which leaves one equation per group. Groups
    are coupled only by members they share, and conjugate gradients solve the equations in a
    few joins over these couples. A member should have few groups, as pairs of them are formed.
    """
    links = records.groupBy(member, group).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s"))
    own = links.groupBy(member).agg(F.collect_list(F.struct(F.col(group).alias("g"), "n", "s")).alias("_own"), F.sum("n").alias("_n"), F.sum("s").alias("_s"))
    share = F.col("n") / (F.col("_n") + member_pull)
    links = cut_lineage(own.select("_own", "_n", "_s", F.inline("_own")).withColumn("share", share))
    groups = links.groupBy("g").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_members"), F.sum("s").alias("total"),
        (F.sum("n") + group_pull - F.sum(F.col("share") * F.col("n"))).alias("d"), F.sum(F.col("s") - F.col("share") * F.col("_s")).alias("r"))
    couples = cut_lineage(links.where(F.size("_own") > 1).select("g", "share", F.explode("_own").alias("o")).where("o.g != g")
                          .groupBy("g", F.col("o.g").alias("other")).agg(F.sum(F.col("share") * F.col("o.n")).alias("w")))

    # b: effects so far; r: what they leave unexplained; p: direction of the next step; d: the equations' diagonal.
    state = cut_lineage(groups.select("g", "n_records", "n_members", (F.col("total") / F.col("n_records")).alias("mean_value"), "d",
                                      F.lit(0.0).alias("b"), "r", (F.col("r") / F.col("d")).alias("p")))
    left = start = state.agg(F.sum(F.col("r") * F.col("r") / F.col("d"))).first()[0] or 0.0
    while left > TOLERANCE ** 2 * start:
        pulled = couples.join(state.select(F.col("g").alias("other"), "p"), "other").groupBy("g").agg(F.sum(F.col("w") * F.col("p")).alias("_from"))
        state = cut_lineage(state.join(pulled, "g", "left").withColumn("q", F.col("d") * F.col("p") - F.coalesce("_from", F.lit(0.0))).drop("_from"))
        step = left / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        r = F.col("r") - step * F.col("q")
        rest = state.agg(F.sum(r * r / F.col("d"))).first()[0]
        state = state.select("g", "n_records", "n_members", "mean_value", "d", (F.col("b") + step * F.col("p")).alias("b"), r.alias("r"),
                             (r / F.col("d") + rest / left * F.col("p")).alias("p"))
        left = rest
    return state.select(F.col("g").alias(group), "n_records", "n_members", "mean_value", F.col("b").alias("effect"))
