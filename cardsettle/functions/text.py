"""Fixed-width text fields for the bank file and the summary report.

Spark's ``rpad``/``lpad`` count characters (code points), as the layouts require, and
cut silently; the money and account helpers therefore fail instead of cutting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def left(value: Column, width: int) -> Column:
    """Left-aligned, blank-padded (or cut) to ``width``; NULL prints as blanks."""
    return F.rpad(F.coalesce(value.cast("string"), F.lit("")), width, " ")


def right(value: Column, width: int) -> Column:
    """Right-aligned, blank-padded on the left to ``width``; NULL prints as blanks."""
    return F.lpad(F.coalesce(value.cast("string"), F.lit("")), width, " ")


def zero_padded(value: Column, width: int, what: str) -> Column:
    """A non-negative integer written with leading zeros in exactly ``width`` digits.

    A negative, NULL or too large value fails the job rather than being cut.
    """
    limit = 10**width - 1
    bad = value.isNull() | (value < 0) | (value > F.lit(limit))
    return F.when(
        bad,
        F.raise_error(F.concat(F.lit(f"{what} does not fit {width} digits: "), F.coalesce(value.cast("string"), F.lit("NULL")))),
    ).otherwise(F.lpad(value.cast("string"), width, "0"))


def dollars(cents: Column) -> Column:
    """Cents as dollars with exactly two decimals and no thousands separator; NULL stays NULL."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").cast("string")


def centred(text: str, page_width: int = 98) -> Column:
    """``text`` centred on a page of ``page_width`` columns (left padding only)."""
    return F.lpad(F.lit(text), page_width // 2 + len(text) // 2, " ")


def bsb_display(bsb: Column) -> Column:
    """A six-digit branch code as ``nnn-nnn``."""
    return F.concat(F.substring(bsb, 1, 3), F.lit("-"), F.substring(bsb, 4, 3))


def valid_bsb(bsb: Column) -> Column:
    """Exactly six ASCII digits."""
    return F.coalesce(bsb.rlike("^[0-9]{6}$"), F.lit(False))


def valid_account(account: Column) -> Column:
    """One to ten ASCII digits."""
    return F.coalesce(account.rlike("^[0-9]{1,10}$"), F.lit(False))
