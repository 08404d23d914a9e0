"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return separate words.
WORD_BREAKS = "[ \\t-\\r]+"


def words_of(text: Column) -> Column:
    """The words of a text as an array; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with every row packed into one struct column ``row``.

    Working columns added beside ``row`` cannot clash with the table's own columns;
    ``select("row.*")`` restores the table.
    """
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))


def repeated_rows(rows: DataFrame, copies: Column) -> DataFrame:
    """Column ``row`` of ``rows``, unpacked, each as often as ``copies`` says; 0 drops it.

    A plain filter would be pushed below the steps that compute its condition and repeat their
    work for every use. One on an exploded value stays where it is.
    """
    return rows.select("row", F.explode_outer(F.array_repeat(F.lit(1), copies)).alias("copy")).filter("copy is not null").select("row.*")
