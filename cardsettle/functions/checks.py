"""Assertions that run inside a Spark plan and fail the job when a row breaks a rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_if(df: DataFrame, bad: Column, message: Column | str) -> DataFrame:
    """Keep ``df`` unchanged, but fail the job on any row where ``bad`` is true.

    The check is a filter, so column pruning can never remove it; it costs no shuffle
    and no extra pass over the data.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return df.filter(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))


def exactly_one_row(df: DataFrame, what: str) -> DataFrame:
    """``df`` reduced to its single row, failing the job unless it has exactly one.

    The result is a one-row frame, so it is always safe to broadcast.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.col(c)).alias(c) for c in cols],
    )
    checked = fail_if(agg, F.col("_n") != 1, F.concat(F.lit(f"expected exactly one {what} row, found "), F.col("_n").cast("string")))
    return checked.select(*cols)
