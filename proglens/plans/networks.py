"""School networks: transfer graph components and flow scores, and peer schools by level mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.operators.graph import connected_components, weighted_pagerank
from proglens.operators.neighbors import knn
from proglens.plans.common import REPORT_YEAR, inputs, prior_pairs, representative
from proglens.plans.longitudinal import school_moves

# Peers listed per school, and the records a school needs to take part.
PEER_COUNT = 5
PEER_MIN_RECORDS = 10
DAMPING = 0.85


def _moves(spark, data_dir) -> DataFrame:
    return school_moves(prior_pairs(inputs(spark, data_dir)))


def school_transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools grouped into clusters connected by students moving between them."""
    labels = connected_components(_moves(spark, data_dir), "prior_school_id", "school_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("school_id"), F.col("label").alias("component_id"), "component_size")


def school_transfer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools scored by the stationary random walk over student transfers (weights = movers)."""
    ranks = weighted_pagerank(_moves(spark, data_dir), "prior_school_id", "school_id", "n_students", DAMPING)
    return ranks.select(F.col("node").alias("school_id"), "score")


def level_mix(inp, year: int = REPORT_YEAR, min_records: int = PEER_MIN_RECORDS) -> DataFrame:
    """Per school with enough `year` records: n and the shares at levels 1 to 4."""
    reps = representative(inp).where((F.col("test_year") == year) & F.col("school_id").isNotNull())
    mix = reps.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("level") == lv).alias(f"_n{lv}") for lv in range(1, 5)])
    return mix.where(F.col("n") >= min_records).select(
        "school_id", "n", *[(F.col(f"_n{lv}") / F.col("n")).alias(f"share_{lv}") for lv in range(1, 5)])


def peer_school_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each school the five schools with the most similar 2019 level mix."""
    mix = level_mix(inputs(spark, data_dir))
    return knn(mix, "school_id", [f"share_{lv}" for lv in range(1, 5)], PEER_COUNT)
