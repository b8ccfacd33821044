"""Secrets in texts, found once per distinct text and rule and remembered in a ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proglens.llm.scratch import Scratch

# A text with more than this part of all rows has its rows spread over several tasks; there are never more such texts.
CROWDED = 1000
# Up to this many unseen texts are picked out by a broadcast of their addresses, before any text is shuffled.
FEW = 200_000


@dataclass(frozen=True)
class Rule:
    """A Java regular expression whose matches are secrets if their group (0: the match) has `least` characters or more.

    Matches are the leftmost ones that don't overlap. A changed rule needs a new
    version, or texts already scanned keep what the old one found.
    """
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNED = Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 0, 18)
HEXADECIMAL = Rule("hex", r"[0-9a-f]{16,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
URL_LOGIN = Rule("url_login", r"://[^/\s:@]{1,100}:[^/\s:@]{1,100}@")
RULES = (ASSIGNED, ACCESS_KEY, HEXADECIMAL, PRIVATE_KEY, URL_LOGIN)

_LEDGER = "blob string, rules array<string>, findings array<struct<start: int, place: int, kind: string, end: int, rule: string>>"


def _matches(text: Column, place: int, rule: Rule) -> Column:
    """Each match as its rule, the characters between it and the one before, its length, and whether it is long enough."""
    value = (lambda hit: F.regexp_extract(hit, rule.pattern, rule.group)) if rule.group else lambda hit: hit

    def measured(hits: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(hits))
        return F.zip_with(hits, gaps, lambda hit, gap: F.struct(
            F.lit(place).alias("place"), F.length(gap).alias("gap"), F.length(hit).alias("size"), (F.length(value(hit)) >= rule.least).alias("long")))

    # The text is split only where there is a match.
    all_hits = F.array(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)))
    return F.flatten(F.transform(all_hits, lambda hits: F.when(F.size(hits) > 0, measured(hits)).otherwise(
        F.array().cast("array<struct<place: int, gap: int, size: int, long: boolean>>"))))


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of texts (blob, text, rules: the names of those to apply)."""
    due = [F.when(F.array_contains("rules", r.name), _matches(F.col("text"), i, r)).otherwise(
        F.array().cast("array<struct<place: int, gap: int, size: int, long: boolean>>")) for i, r in enumerate(rules)]
    hits = blobs.select("blob", "rules", F.posexplode_outer(F.concat(*due)).alias("at", "hit")).select("blob", "rules", "at", "hit.*")
    # A running sum instead of a growing array, so a text with very many matches takes no longer for each.
    upto = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "place").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    kind, name = (F.get(F.array(*[F.lit(v) for v in values]), F.col("place")) for values in ([r.kind for r in rules], [r.name for r in rules]))
    end = F.col("upto").cast("int")
    return hits.withColumn("upto", upto).groupBy("blob").agg(F.any_value("rules").alias("rules"), F.array_sort(F.collect_list(F.when(
        F.col("long"), F.struct((end - F.col("size")).alias("start"), "place", kind.alias("kind"), end.alias("end"), name.alias("rule"))))).alias("findings"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add `blob` and `findings` to every row, a version of some file; `text` is dropped, columns of these names are replaced.

    blob is the SHA-256 of the text. findings lists kind, start and end (code
    points, end exclusive) of all secrets, by start, then in the order of `rules`.
    Null counts as an empty text, which has none. Rows may repeat; an empty table stays empty.

    `ledger` is a folder that this function fills, a row per distinct text with the rules
    applied and what they found. Only texts and rules that are not in it yet are scanned,
    so a file's history costs what is new in it: while new texts are `FEW`, known ones are
    hashed but never shuffled. A run that stops midway leaves whole rows only; the next
    one scans what is missing.
    """
    spark = versions.sparkSession
    scratch = Scratch(spark, "secrets")
    content = F.coalesce(F.col(text), F.lit(""))
    named = versions.drop("blob", "findings").withColumn("blob", F.sha2(content, 256))
    paths = scratch.store(named.drop(text).withColumn("_row", F.monotonically_increasing_id()), "paths")
    names = F.array(*[F.lit(r.name) for r in rules])

    try:
        known = spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    texts = named.select("blob", content.alias("text"))
    once = lambda rows: rows.groupBy("blob").agg(F.any_value("text").alias("text"))
    if known is None:
        _scan(once(texts).withColumn("rules", names), rules).write.mode("append").parquet(ledger)
    else:
        scanned = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("_scanned"))
        lacking = F.array_except(names, F.coalesce("_scanned", F.array().cast("array<string>")))
        unseen = scratch.store(paths.select("blob").distinct().join(scanned, "blob", "left").select("blob", lacking.alias("rules"))
                               .where(F.size("rules") > 0), "unseen")
        if n_unseen := unseen.count():
            wanted = texts.join(F.broadcast(unseen.select("blob")), "blob", "left_semi") if n_unseen <= FEW else texts
            _scan(once(wanted).join(unseen, "blob"), rules).write.mode("append").parquet(ledger)

    order = F.array_position(names, F.col("hit.rule")).cast("int")
    found = spark.read.schema(_LEDGER).parquet(ledger).join(paths.select("blob").distinct(), "blob", "left_semi") \
        .select("blob", F.explode("findings").alias("hit")).where(order > 0).groupBy("blob") \
        .agg(F.array_sort(F.collect_set(F.struct("hit.start", order.alias("place"), "hit.kind", "hit.end"))).alias("_found"))
    total = paths.count()
    crowded = F.broadcast(paths.groupBy("blob").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") * CROWDED > total)
                          .select("blob", F.ceil(F.col("_rows") * CROWDED / max(total, 1)).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    found = found.join(crowded, "blob", "left").select("blob", "_found", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))
    return paths.join(crowded, "blob", "left").withColumn("_part", F.pmod("_row", parts)).join(found, ["blob", "_part"], "left") \
        .select(*[c for c in paths.columns if c != "_row"], F.transform(
            F.coalesce("_found", F.array().cast(found.schema["_found"].dataType)),
            lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"))).alias("findings"))
