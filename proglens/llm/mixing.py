"""Interleaving sources so that every stretch of the corpus holds them in their target proportions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proglens.llm.order import number_rows
from proglens.llm.scratch import Scratch

# The lane shared by all sources that have no weight of their own.
REST = "(other sources)"
# Sources with a weight of their own, and slots after which the schedule repeats.
LANES, PERIOD = 100, 1000


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> dict[str, int]:
    """Integer weights (sum `PERIOD`) in proportion to document counts to the power `exponent`.

    An exponent below 1 raises small sources against large ones. Of the
    `LANES` - 1 largest sources, those due a slot of the period or more get
    their own weight. `REST` gets the sum of what all others, null included,
    are due, so the result stays small however many sources there are.
    """
    shared = docs.groupBy(source).agg((F.count(F.lit(1)) ** exponent).alias("_share"))
    total, sources = shared.agg(F.sum("_share"), F.count(F.lit(1))).first()
    own = shared.where(F.col(source).isNotNull() & (F.col(source) != REST) & (F.col("_share") * PERIOD >= (total or 0))) \
        .orderBy(F.desc("_share"), source).limit(LANES - 1).collect()
    shares = {r[source]: r["_share"] for r in own}
    if len(own) < sources:
        shares[REST] = total - sum(shares.values())
    weights = {k: max(1, int(PERIOD * v / total)) for k, v in shares.items()}
    # What rounding down has left goes to those it took most from.
    for k in sorted(shares, key=lambda k: weights[k] - PERIOD * shares[k] / total)[:PERIOD - sum(weights.values())]:
        weights[k] += 1
    return weights


def pfair_schedule(parts: Column) -> Column:
    """Which lane has each slot of one period, for an array of integer weights.

    Block k of a lane with weight w of W may run from slot floor(k W / w) and
    must have run by slot ceil((k + 1) W / w). The slot goes to the released
    block with the earliest deadline. Every deadline is met, so at any slot no
    lane is a whole block ahead of or behind its share.
    """
    period = F.aggregate(parts, F.lit(0), lambda a, w: a + w)

    def step(state: Column, slot: Column) -> Column:
        def deadline(w: Column, lane: Column) -> Column:
            done = F.get(state["done"], lane)
            released = (done < w) & (F.floor(done * period / w) <= slot)
            return F.when(released, F.struct(F.ceil((done + 1) * period / w).alias("deadline"), lane.alias("lane")))

        return F.get(F.transform(F.array(F.array_min(F.transform(parts, deadline))["lane"]), lambda lane: F.struct(
            F.transform(state["done"], lambda n, i: n + (i == lane).cast("int")).alias("done"),
            F.concat(state["slots"], F.array(lane)).alias("slots"))), F.lit(0))

    start = F.struct(F.transform(parts, lambda w: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("slots"))
    return F.aggregate(F.sequence(F.lit(0), period - 1), start, step, lambda state: state["slots"])


def _lane_slots(nodes: DataFrame, parts: Column, *keys: str) -> DataFrame:
    """The sorted slots of each lane (_lane, _slots) in the schedule of each row of `nodes`."""
    slots = nodes.select(*keys, F.posexplode(pfair_schedule(parts)).alias("_slot", "_lane"))
    return slots.groupBy(*keys, "_lane").agg(F.array_sort(F.collect_list("_slot")).alias("_slots"))


def _shared_lane(sources: DataFrame, scratch: Scratch) -> DataFrame:
    """How the sources (_source, _share) of one lane take turns: _source and _steps, from the source up to the lane.

    Up to `LANES` sources of similar share form a group with a schedule of its
    own, up to `LANES` groups a larger one, and so on. A step holds the slots of
    a member in its group's schedule and the length of that schedule.
    """
    paths = sources.select("_source", F.col("_source").alias("_node"), F.array().cast("array<struct<slots: array<int>, period: long>>").alias("_steps"))
    nodes, level = sources.select(F.col("_source").alias("_node"), "_share"), 0
    while True:
        ranked = number_rows(nodes.select("_node", "_share", F.lit(0).alias("_all"), (-F.col("_share")).alias("_order")),
                             "_all", ["_order", "_node"], f"_rank{level}", scratch)
        rank = F.col(f"_rank{level}")
        placed = ranked.select("_node", "_share", F.floor(rank / LANES).cast("string").alias("_group"), (rank % LANES).cast("int").alias("_lane"))
        groups = placed.groupBy("_group").agg(F.sum("_share").alias("_total"), F.array_sort(F.collect_list(F.struct("_lane", "_share"))).alias("_members"))
        groups = scratch.store(groups.select("_group", "_total", F.transform("_members", lambda m: F.greatest(
            F.lit(1), F.round(m["_share"] / F.col("_total") * PERIOD).cast("int"))).alias("_parts")), f"groups{level}")
        period = F.aggregate("_parts", F.lit(0).cast("long"), lambda a, w: a + w)
        turns = _lane_slots(groups, F.col("_parts"), "_group").join(groups.select("_group", period.alias("_period")), "_group")
        steps = placed.join(turns, ["_group", "_lane"]).select(
            "_node", "_group", F.struct(F.col("_slots").alias("slots"), F.col("_period").alias("period")).alias("_step"))
        paths = scratch.store(paths.join(steps, "_node").select(
            "_source", F.col("_group").alias("_node"), F.concat("_steps", F.array("_step")).alias("_steps")), f"paths{level}")
        if groups.count() <= 1:
            return paths.select("_source", "_steps")
        nodes, level = groups.select(F.col("_group").alias("_node"), F.col("_total").alias("_share")), level + 1


def mix_sources(docs: DataFrame, weights: dict[str, int], source: str = "source", key: str = "doc_id",
                block_rows: int = 16, exponent: float = 0.5) -> DataFrame:
    """Put all documents in an order in which the sources keep their target weights.

    Adds lane, block (number of the document's block in its lane), release and
    deadline (slots between which the block is due), slot and position (sorts the
    mix; unique); columns of these names are replaced. Rows come back sorted by position over ordered partitions.

    At any slot each lane has run within one block of its weighted share. A
    lane that runs out leaves its slots empty, and the others keep their
    proportions; no document is dropped or repeated. Sources without a weight,
    null included, share the lane `REST`; a weight for it is added (1) if
    missing. Inside it each source keeps a share of its own, in proportion to
    its document count to the power `exponent` (rounded to a thousandth of its
    group), and one that runs out leaves its blocks of the lane empty. Within a
    source documents are shuffled by a hash of `key`. An empty table stays empty.
    """
    docs = docs.drop("lane", "block", "release", "deadline", "slot", "position")
    lanes = {k: w for k, w in weights.items() if w > 0} | ({} if weights.get(REST) else {REST: 1})
    names, parts = list(lanes), F.array(*[F.lit(w) for w in lanes.values()])
    period = sum(lanes.values())
    spark = docs.sparkSession
    schedule = _lane_slots(spark.range(1), parts)

    listed = F.array_position(F.array(*[F.lit(n) for n in names]), F.coalesce(source, F.lit(REST)))
    lane = F.when(listed > 0, listed - 1).otherwise(names.index(REST)).cast("int")
    scratch = Scratch(spark, "mix")
    # A null source is one of its own, apart from an empty name.
    named = docs.withColumns({"_lane": lane, "_source": F.coalesce(F.concat(F.lit("="), source), F.lit("")), "_mixed": F.xxhash64(key)})
    ranked = number_rows(named, "_source", ["_mixed", key], "_place", scratch)
    weight = F.get(parts, F.col("_lane"))
    block = F.floor(F.col("_place") / block_rows)
    sharing = scratch.store(named.where(F.col("_lane") == names.index(REST)).groupBy("_source")
                            .agg((F.count(F.lit(1)) ** exponent).alias("_share")), "sharing")
    if sharing.count() > 1:
        ranked = ranked.join(_shared_lane(sharing, scratch), "_source", "left")
        block = F.aggregate(F.coalesce("_steps", F.array()), block, lambda at, step: F.floor(at / F.size(step["slots"])) * step["period"]
                            + F.get(step["slots"], (at % F.size(step["slots"])).cast("int")))
    return ranked.join(F.broadcast(schedule), "_lane") \
        .withColumn("block", block) \
        .withColumn("slot", F.floor(F.col("block") / weight) * period + F.get("_slots", (F.col("block") % weight).cast("int"))) \
        .select(*docs.columns, F.get(F.array(*[F.lit(n) for n in names]), F.col("_lane")).alias("lane"), "block",
                F.floor(F.col("block") * period / weight).alias("release"),
                F.ceil((F.col("block") + 1) * period / weight).alias("deadline"), "slot",
                (F.col("slot") * block_rows + F.col("_place") % block_rows).alias("position")) \
        .repartitionByRange("position").sortWithinPartitions("position")
