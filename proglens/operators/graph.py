"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep the graph in DataFrames and iterate with joins and
aggregations; the driver only sees one or two numbers per iteration. Lineage
is cut with reliable checkpoints in the shared checkpoint folder, so a lost
executor costs at most a few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.session import checkpoint_dir
from proglens.sources.store import cut_lineage

# Iterations of the component search between reliable checkpoints.
CHECKPOINT_EVERY = 5
# Edges that one task walks in every iteration of the random walk.
EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node on an edge with the smallest node id of its component (edges undirected).

    Each round a node takes the smallest label among itself and its
    neighbours, then the label which the node of that name has itself. The
    second step doubles the distance a label travels, so long chains need few
    rounds. Ends when no label changes.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = cut_lineage(both)
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    for i in count():
        offers = both.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        near = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        new = near.join(near.select(F.col("node").alias("label"), F.col("label").alias("_far")), "label") \
            .select("node", F.col("_far").alias("label"))
        new = cut_lineage(new) if (i + 1) % CHECKPOINT_EVERY == 0 else new.persist()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node") \
            .where(F.col("label") != F.col("_old")).limit(1).count()
        labels.unpersist()   # the new round is stored; the old one is no longer read
        labels = new
        if changed == 0:
            break
    return labels


def weighted_pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
                      damping: float = 0.85, tol: float = 1e-11) -> DataFrame:
    """Stationary scores s(v) = (1-d)/N + d * (sum_u s(u) w(u,v)/out(u) + dangling mass / N).

    Nodes are those on any edge. Dangling nodes (no out-edges) spread their
    score evenly over all nodes. Iterates until the L1 change is below `tol`.
    Returns node, score (scores sum to 1).

    The edges are partitioned by source once and stay there; each iteration
    shuffles the scores to them. Nothing is broadcast, as that would take the
    graph or its scores through the driver in every iteration.
    """
    w = cut_lineage(edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).cast("double").alias("w")))
    out = w.groupBy("u").agg(F.sum("w").alias("_out")).hint("merge")
    nodes = w.select(F.col("u").alias("node")).union(w.select(F.col("v").alias("node"))).distinct()
    nodes = cut_lineage(nodes.join(out.withColumnRenamed("u", "node"), "node", "left")
                        .select("node", F.col("_out").isNull().alias("dangling")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    tasks = w.count() // EDGES_PER_TASK + 1
    norm = cut_lineage(w.join(out, "u").select("u", "v", (F.col("w") / F.col("_out")).alias("p"))).repartition(tasks, "u").persist()
    ranks = nodes.withColumn("score", F.lit(1.0 / n))
    dangling = ranks.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    while True:
        scores = ranks.select(F.col("node").alias("u"), "score").repartition(tasks, "u").hint("shuffle_hash")
        contrib = norm.join(scores, "u").select(F.col("v").alias("node"), (F.col("score") * F.col("p")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = cut_lineage(contrib.unionByName(ranks, allowMissingColumns=True).groupBy("node").agg(
            F.max("dangling").alias("dangling"), F.max("score").alias("_old"),
            (F.lit(base) + F.lit(damping) * F.coalesce(F.sum("_in"), F.lit(0.0))).alias("score")))
        # The L1 change and the next dangling mass together.
        stats = new.agg(F.sum(F.abs(F.col("score") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dangling")).first()
        dangling = stats["dangling"] or 0.0
        ranks = new.drop("_old")
        if stats["delta"] < tol:
            break
    norm.unpersist()
    return ranks.select("node", "score")
