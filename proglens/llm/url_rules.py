"""Allow and block rules for URLs, matched by a sort-merge range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proglens.llm.scratch import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a `://` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _key(labels: Column, path: Column) -> Column:
    # Reversed host, then '#', which neither part can hold, then the path.
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("#"), path).cast("binary")


def _intervals(rules: DataFrame) -> DataFrame:
    """Points on the key line at which the innermost active rule changes.

    A rule covers the keys that start with its own key. Such intervals nest,
    so where one ends the rule around it is active again: its longest proper
    prefix among the rules, found by equality on the prefixes of each rule.
    """
    opened = rules.groupBy("key").agg(F.max_by(F.struct("rule", "verdict"), "verdict").alias("active"))
    prefixes = opened.select("key", F.explode(F.expr(
        "filter(transform(sequence(0, length(key)), n -> substring(key, 1, n)), p -> p != key)")).alias("outer"))
    around = prefixes.join(opened.select(F.col("key").alias("outer"), F.col("active").alias("after")), "outer") \
        .groupBy("key").agg(F.max_by("after", F.length("outer")).alias("after"))
    nothing = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    closed = opened.join(around, "key", "left").select(
        F.concat("key", F.unhex(F.lit("FF"))).alias("key"), F.coalesce("after", nothing).alias("active"))
    return opened.select("key", "active").unionByName(closed)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of `urls`; other columns and repeated rows stay.

    `rules` has host, path and verdict (allow or block), each once per host
    and path; of contradicting rules, block holds. A rule fits its host and
    all subdomains if the URL's path starts with the rule's path. Of several,
    the one with the longest host wins, then the longest path. Rows without a
    fitting rule, null and malformed URLs included, get a null rule and the
    `default` verdict.

    Rules and URLs share one sorted key line. A sweep over it carries the
    innermost active rule to each URL key: a running value within range
    partitions, plus the last rule of the partitions before. A URL asks once
    per host suffix, and only as deep as the rules go, so equal questions are
    asked once however many rows share them.
    """
    scratch = Scratch(urls.sparkSession, "url-rules")
    named = rules.select(F.split(F.translate("host", _UPPER, _LOWER), r"\.").alias("labels"), "path", "verdict",
                         F.concat(F.translate("host", _UPPER, _LOWER), "path").alias("rule"))
    deepest = named.agg(F.max(F.size("labels")), F.max(F.length("path"))).first()
    labels, letters = deepest[0] or 1, deepest[1] or 0
    host, path = host_and_path(F.col(url))
    rows = urls.withColumns({"host": host, "path": path}) \
        .withColumns({"_site": F.substring_index("host", ".", -labels), "_start": F.left("path", F.lit(letters))})

    asked = rows.select("_site", "_start").distinct()
    suffixes = F.split("_site", r"\.")
    asked = asked.select("_site", "_start", F.explode(F.sequence(F.lit(1), F.size(suffixes))).alias("_depth")) \
        .withColumn("key", _key(F.slice(suffixes, -F.col("_depth"), F.col("_depth")), F.col("_start")))
    points = _intervals(named.select(_key(F.col("labels"), F.col("path")).alias("key"), "rule", "verdict"))
    line = asked.withColumn("active", F.lit(None).cast(points.schema["active"].dataType)) \
        .unionByName(points, allowMissingColumns=True)
    # A point (no depth, so first) comes before the questions with the same key.
    line = scratch.store(line.repartitionByRange("key", "_depth", "_site", "_start")
                         .withColumn("_part", F.spark_partition_id()), "line")

    last = line.where("_depth IS NULL").groupBy("_part").agg(F.max_by("active", "key").alias("_last"))
    parts = line.select("_part").distinct().join(last, "_part", "left")
    before = parts.select("_part", F.last("_last", True).over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    running = F.last("active", True).over(Window.partitionBy("_part").orderBy("key", "_depth")
                                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = line.withColumn("_active", running).where("_depth IS NOT NULL").join(before, "_part") \
        .select("_site", "_start", "_depth", F.coalesce("_active", "_before").alias("_active")) \
        .where("_active.rule IS NOT NULL") \
        .groupBy("_site", "_start").agg(F.max_by("_active", "_depth").alias("_active"))
    return rows.join(found, ["_site", "_start"], "left").select(
        *[c for c in urls.columns if c not in ("host", "path", "rule", "verdict")], "host", "path",
        F.col("_active.rule").alias("rule"), F.coalesce("_active.verdict", F.lit(default)).alias("verdict"))
