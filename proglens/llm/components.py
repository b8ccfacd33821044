"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """Return node and component (the smallest node it reaches) for every node of `links` (a, b), self included.

    Alternating large-star and small-star: each round hangs the larger, then the
    smaller neighbours of every node on the smallest node it sees, so paths
    halve and the links end as one star per component. Rounds grow with the
    logarithm of the longest path. Every round is one stored table, and only
    a checksum of it reaches the driver.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = scratch.store(edges, f"{name}-0")
    seen, turn = None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()
        edges = scratch.store(small, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
