"""The corpus operators applied to a folder of Parquet tables.

Each function takes a session and the folder and returns one DataFrame. They add nothing
but the table's name, the standard parameters and digests of long results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle.llm import decontaminate, mixing, quality, repeats, secrets, simhash, token_counts, token_shards, toxicity, warc
from cardsettle.session import work_dir


#: Parts of the corpus's words that the languages are to have.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, ratios and verdict of the quality rules for every document."""
    return quality.assess(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, distance=3)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items of every document that lie in copied 10-word passages."""
    found = decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is to occur so that the languages reach their target shares."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return mixing.document_rates(docs, labels, domain="lang", least_rate=0.0, shares=LANGUAGE_SHARES)


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by encoded length, with the corpus total at every context limit."""
    return token_counts.length_histogram(_table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order and list the files written."""
    path = work_dir(spark, "token-shards")
    token_shards.write_shards(_table(spark, folder, "documents"), path)
    return token_shards.shard_index(spark, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and describe every record found."""
    path = work_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    revisit = F.col("record_type") == "revisit"
    return warc.read_archives(spark, path).select(
        warc.page_number("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        warc.page_number("refers_to").alias("refers_to"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def places(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(F.filter("findings", lambda x: x["kind"] != "model")), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic")
    scored = toxicity.toxicity(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur twice."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return repeats.without_repeats(_table(spark, folder, "documents"), length=400).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
