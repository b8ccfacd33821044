"""Exact k-nearest neighbours between small profile vectors without comparing all pairs.

Profiles are shares in [0, 1]. Identical profiles are collapsed first: the
search runs over distinct vectors, each weighted by how many points hold it,
so a profile shared by a third of all points is one row, not a block of
pairs. Vectors are hashed to grid cells of width h on the first three
coordinates; a vector's candidates are the vectors in its own and the 26
adjacent cells, which hold every vector within distance h. When at least k
other points lie within h, the k nearest are among them. Vectors with fewer
go to the next round with h doubled; once h covers the unit cube every vector
is a candidate, so the answer is always exact. Profiles crowd around typical
mixes, so the first width follows their measured density: it is halved until a
vector shares its cell with about k others. A round keeps only the k + 1
nearest vectors of each.

Each vector contributes only its k + 1 smallest member ids (ties in distance
go to smaller ids, so no other member can make a top k), and each point's
answer is the top k of its vector's top k + 1 without itself.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proglens.session import checkpoint_dir
from proglens.sources.store import cut_lineage

# Widths tried for the first round, each half the one before.
HALVINGS = 16
# Candidates outnumber vectors by far, so tasks are sized by these and not by their bytes.
VECTORS_PER_TASK = 2_000


def first_width(n_vectors: int, n_dims: int, k: int) -> float:
    """Cell width at which `n_vectors` spread over the unit cube put k into each cell."""
    return min(1.0, (k / max(n_vectors, 1)) ** (1 / min(n_dims, 3)))


def _fitted_width(vectors: DataFrame, n_vectors: int, dims: list[str], k: int) -> float:
    """The first of `first_width` and its halves at which the average vector has at most k others in its cell."""
    widest = first_width(n_vectors, len(dims), k)
    widths = vectors.withColumn("_width", F.explode(F.array(*[F.lit(widest / 2 ** i) for i in range(HALVINGS)])))
    cells = widths.groupBy("_width", *[F.floor(F.col(d) / F.col("_width")) for d in dims[:3]]).count()
    pairs = dict(cells.groupBy("_width").agg(F.sum(F.col("count") * (F.col("count") - 1))).collect())
    # Vectors that differ only beyond the third coordinate share a cell at any width.
    enough = min(pairs.values(), default=0) + k * n_vectors
    return max((width for width, n in pairs.items() if n <= enough), default=widest)


def _nearest_vectors(vectors: DataFrame, dims: list[str], k: int) -> DataFrame:
    """Per query vector _q, up to k + 1 nearest vectors _v (itself included) that hold its k nearest other points.

    Output: _q, _v, distance. The last round (width 2 or more) takes all vectors.
    """
    n_vectors = vectors.count()
    tasks = max(1, math.ceil(n_vectors / VECTORS_PER_TASK))
    grid_dims = dims[:3]
    offsets = list(itertools.product((-1, 0, 1), repeat=len(grid_dims)))
    cell_keys = [f"_c{i}" for i in range(len(grid_dims))]
    per_query = Window.partitionBy("_q")
    pending = vectors
    width = _fitted_width(vectors, n_vectors, dims, k)
    found = None
    while True:
        last = width >= 2.0
        cell = [F.floor(F.col(d) / width).alias(f"_c{i}") for i, d in enumerate(grid_dims)]
        cells = vectors.select("_vid", "_m", *dims, *cell)
        probe = pending.select("_vid", *dims, *cell).select(
            F.col("_vid").alias("_q"), *[F.col(d).alias(f"_s_{d}") for d in dims],
            F.explode(F.array(*[F.struct(*[(F.col(f"_c{i}") + F.lit(o[i])).alias(f"_c{i}")
                                            for i in range(len(grid_dims))]) for o in offsets])).alias("_cell"))
        probe = probe.select("_q", *[f"_s_{d}" for d in dims],
                             *[F.col("_cell")[f"_c{i}"].alias(f"_c{i}") for i in range(len(grid_dims))])
        cand = probe.repartition(tasks, *cell_keys).join(cells.repartition(tasks, *cell_keys).hint("shuffle_hash"), cell_keys)
        dist = F.sqrt(sum((F.col(f"_s_{d}") - F.col(d)) ** 2 for d in dims))
        cand = cand.select("_q", F.col("_vid").alias("_v"), "_m", dist.alias("distance"))
        near = cand if last else cand.where(F.col("distance") <= F.lit(width))
        near = near.withColumn("_r", F.row_number().over(per_query.orderBy("distance", "_v"))).where(F.col("_r") <= k + 1)
        # Points within the width, the query vector's own members included.
        done = near.withColumn("_n", F.sum("_m").over(per_query)).where(F.lit(last) | (F.col("_n") - 1 >= k))
        got = cut_lineage(done.select("_q", "_v", "distance"))
        found = got if found is None else found.unionByName(got)
        if last:
            break
        pending = cut_lineage(pending.join(got.select(F.col("_q").alias("_vid")).hint("merge"), "_vid", "left_anti"))
        if pending.isEmpty():
            break
        width *= 2
    return found


def knn(points: DataFrame, key: str, dims: list[str], k: int) -> DataFrame:
    """Per point its k nearest other points: key, nbr_rank, neighbor_id, distance.

    Ties in distance go to the smaller neighbour key. Fewer than k rows when
    fewer other points exist.
    """
    checkpoint_dir(points.sparkSession)
    pts = cut_lineage(points.select(F.col(key).alias("_id"), *[F.col(d).cast("double").alias(d) for d in dims]))
    # Distinct vectors, named by their smallest member id, with their sizes.
    vectors = cut_lineage(pts.groupBy(*dims).agg(F.min("_id").alias("_vid"), F.count(F.lit(1)).alias("_m")))
    members = pts.join(vectors.select(*dims, "_vid"), dims).select("_id", "_vid")
    # The k + 1 smallest ids of each vector (a partial top-n runs before the shuffle).
    by_id = Window.partitionBy("_vid").orderBy("_id")
    firsts = members.withColumn("_r", F.row_number().over(by_id)).where(F.col("_r") <= k + 1) \
        .select(F.col("_vid").alias("_v"), F.col("_id").alias("_nbr"))
    cand = _nearest_vectors(vectors, dims, k).join(firsts, "_v")
    by_dist = Window.partitionBy("_q").orderBy("distance", "_nbr")
    top = cand.withColumn("_r", F.row_number().over(by_dist)).where(F.col("_r") <= k + 1) \
        .select("_q", "_nbr", "distance")
    per_point = members.select(F.col("_id").alias("_src"), F.col("_vid").alias("_q")).join(top, "_q") \
        .where(F.col("_src") != F.col("_nbr"))
    ranked = per_point.withColumn("nbr_rank", F.row_number().over(
        Window.partitionBy("_src").orderBy("distance", "_nbr"))).where(F.col("nbr_rank") <= k)
    return ranked.select(F.col("_src").alias(key), F.col("nbr_rank").cast("int"),
                         F.col("_nbr").alias("neighbor_id"), "distance")
