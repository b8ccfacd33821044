"""The operators applied to a folder of corpus tables, each returning one compact report row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.llm import (
    alignment, decontamination, language_model, mixing, near_duplicates, near_vectors, repeats, secrets, sharding, token_counts, toxicity,
    url_rules, whitening,
)
from proglens.llm.scratch import Scratch
from proglens.sources.tables import table_path

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every crawled page."""
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(
        F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])))
    return url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 16 shards of near-equal bytes; copies of a text lie side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return sharding.shard_by_bytes(docs, "text_hash", "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a training order that keeps tempered source weights."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2,048-token context."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), file) \
        .withColumn("over_limit", F.col("n_tokens") > 2048)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies inside passages of benchmark items, and which items."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", decontamination.covered_words().alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def held_out(key: str = "doc_id"):
    """A fifth of all documents, by checksum of their id, that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer every document is to those labelled as good than to the whole corpus."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return language_model.cross_entropy_difference(_table(spark, data_dir, "documents"), good)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by sets of two-word shingles at a similarity of 0.8."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), words=2)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those with the same label."""
    return near_vectors.near_vector_groups(_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that earlier documents hold."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document, and how usual their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(
        _table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
        digest=True).withColumnRenamed("groups", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, a row for each component."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials and keys, with a digest of those of the three basic kinds."""
    found = secrets.scan_versions(_table(spark, data_dir, "documents").select("doc_id", "text"), Scratch(spark, "ledger").path("scanned"))
    basic = [r.kind for r in (secrets.ASSIGNED, secrets.ACCESS_KEY, secrets.HEXADECIMAL)]
    of = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    spans = lambda hits: F.array_join(F.transform(hits, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(spans(of(*basic)), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))
