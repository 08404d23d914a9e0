"""Exact token counts of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsettle.llm.tokens import encoder, share_vocabulary


def encoded_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``n_tokens`` of each row of ``docs``; null and empty texts have none."""
    shared = share_vocabulary(docs.sparkSession.sparkContext, vocabulary)

    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(shared).encode_to_numpy
        return pd.Series([len(encode(text, disallowed_special=())) if text else 0 for text in texts], dtype="int64")

    return docs.select(F.pandas_udf(count, "long")("text").alias("n_tokens"))


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per encoded length that occurs, shortest first.

    ``n_docs`` documents have ``n_tokens`` tokens. With a context limit of ``n_tokens``,
    ``docs_over`` documents are cut and ``tokens_kept`` tokens of the corpus remain;
    ``tokens_total`` is the whole corpus and ``doc_share`` the share of documents that fit,
    so the shortest length with ``doc_share >= q`` is the exact q-quantile. Repeated rows
    count as often as they occur; an empty table gives no rows.
    """
    lengths = encoded_lengths(docs, vocabulary).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    # From here on there is one row per different length, however many documents there are.
    everything = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    longer = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    over = F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens = F.col("n_tokens") * F.col("n_docs")
    return lengths.select(
        "n_tokens", "n_docs", over.alias("docs_over"),
        (F.sum(tokens).over(up_to) + F.col("n_tokens") * over).alias("tokens_kept"),
        F.sum(tokens).over(everything).alias("tokens_total"),
        (F.sum("n_docs").over(up_to) / F.sum("n_docs").over(everything)).alias("doc_share"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens that remain if every document is cut to ``limit`` tokens, for any limit."""
    kept = F.least("n_tokens", F.lit(limit)) * F.col("n_docs")
    return histogram.agg(F.coalesce(F.sum(kept), F.lit(0)).alias("kept")).first().kept
