"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix, and write token shards.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)`` and returns a
DataFrame that is written as Parquet and read again before the next step, so a stopped run
loses one step at most and no plan grows over several of them. ``folder`` holds the tables
that steps need beside the documents (``benchmark``, ``labels``).

Every step but the last returns the columns of its input unchanged, extra ones included, and
an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsettle.llm import decontaminate, mixing, quality, simhash, token_shards
from cardsettle.session import stored, work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that break a quality rule.

    Null and empty texts have too few words and go. Repeated rows stay or go together.
    """
    return quality.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Of repeated rows one stays. All texts without words are copies of each other. Different
    texts stay even if they share an id or have none.
    """
    return simhash.keep_one_each(docs, shingle_words=3, distance=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item.

    Null and empty texts stay, as does everything if the benchmark is empty. Repeated rows stay
    or go together.
    """
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of rare languages so that the languages reach their target shares.

    No document is lost, null and empty texts included. Repeated rows are repeated alike. Without
    labelled documents every row stays as it is.
    """
    return mixing.mixed(docs, spark.read.parquet(f"{folder}/labels.parquet"), domain="lang")


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the tokens in training order and return the list of shards.

    Null and empty texts give no tokens, repeated rows are written as often as they occur, and
    without any tokens the list is empty.
    """
    path = work_dir(spark, "token-shards")
    token_shards.write_shards(docs, path)
    return token_shards.shard_index(spark, path)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("language mix", mix_languages),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``; returns what the last one returns."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
