"""Bank files as the bank sees them: checked against their own totals, then posted to accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.operators.replay import period_sql
from cardsettle.operators.settle import CREDIT_CODE, DEBIT_CODE


def _number(start: int, width: int) -> Column:
    """A field as a number; null where it isn't one."""
    return F.expr(f"try_cast(trim(substring(line, {start}, {width})) AS BIGINT)")


def file_details(lines: DataFrame) -> DataFrame:
    """``file, bsb, account, txn_code, cents`` of the detail records in ``lines(file, line)``."""
    return lines.filter("line like '1%'").select(
        "file", F.translate(F.substring("line", 2, 7), "-", "").alias("bsb"), F.rtrim(F.substring("line", 9, 10)).alias("account"),
        _number(19, 2).alias("txn_code"), _number(21, 10).alias("cents"),
    )


def file_checks(lines: DataFrame) -> DataFrame:
    """``file, reason``: why a file is not posted, null if it is.

    Its trailer must be there once and agree with the details on net, credits, debits and
    number of records, and its credits must equal its debits.
    """
    def total(code: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("txn_code") == code, F.col("cents"))), F.lit(0))

    unreadable = F.count(F.when(F.col("cents").isNull() | ~F.coalesce(F.col("txn_code").isin(CREDIT_CODE, DEBIT_CODE), F.lit(False)), 1))
    sums = file_details(lines).groupBy("file").agg(
        total(CREDIT_CODE).alias("credits"), total(DEBIT_CODE).alias("debits"), F.count("*").alias("records"), unreadable.alias("unreadable")
    )
    stated = F.struct(_number(21, 10).alias("net"), _number(31, 10).alias("credits"), _number(41, 10).alias("debits"), _number(69, 6).alias("records"))
    trailers = lines.groupBy("file").agg(
        F.count(F.when(F.col("line").startswith("7"), 1)).alias("trailers"), F.max(F.when(F.col("line").startswith("7"), stated)).alias("stated")
    )
    found = trailers.join(sums, "file", "left").fillna(0, ["credits", "debits", "records", "unreadable"])
    agrees = F.struct(F.col("credits") - F.col("debits"), "credits", "debits", "records") == F.struct(*[F.col(f"stated.{c}") for c in ("net", "credits", "debits", "records")])
    reason = (
        F.when(F.col("trailers") != 1, "not exactly one trailer")
        .when(F.col("unreadable") > 0, "unreadable detail")
        .when(~F.coalesce(agrees, F.lit(False)), "totals differ from the trailer")
        .when(F.col("credits") != F.col("debits"), "credits and debits differ")
    )
    return found.select("file", reason.alias("reason"))


def post(lines: DataFrame) -> DataFrame:
    """``bsb, account, n_entries, credit_cents, debit_cents`` of each account in the files that add up."""
    sound = file_checks(lines).filter("reason is null").select("file")

    def cents(code: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("txn_code") == code, F.col("cents"))), F.lit(0)).cast("bigint")

    return file_details(lines).join(sound, "file").groupBy("bsb", "account").agg(
        F.count("*").alias("n_entries"), cents(CREDIT_CODE).alias("credit_cents"), cents(DEBIT_CODE).alias("debit_cents")
    )


# Reference SQL (DuckDB): the same sums from the entries that the files are written from.
BANK_POSTINGS_SQL = period_sql(
    """SELECT bsb, account, count(*) AS n_entries, CAST(coalesce(sum(credit_cents), 0) AS BIGINT) AS credit_cents,
       CAST(coalesce(sum(debit_cents), 0) AS BIGINT) AS debit_cents FROM entries GROUP BY bsb, account"""
)
