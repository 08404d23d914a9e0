"""One settlement day: merchant totals, the minimum payout, numbered credits, the
balancing debit and the stamps that link paid transactions to their credit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsettle.functions.checks import exactly_one_row, fail_if
from cardsettle.functions.dates import compact_date
from cardsettle.schemas import SETTLEMENT_COLUMNS

# Fixed values of every settlement entry: record type, transaction codes for a credit to a
# merchant and for the balancing debit, bank flags, remitter text and tax field.
RECORD_TYPE = 1
CREDIT_CODE = 50
DEBIT_CODE = 12
CREDIT_FLAG = "F"
DEBIT_FLAG = "N"
REMITTER = "SMARTCARD TRANS"
GST_TAX = "00000000"
# Lodgement references are the settle date as yyyyMMdd and a 7-digit number.
REF_DIGITS = 7
MAX_ENTRIES_PER_DAY = 10**REF_DIGITS - 1
MINIMUM_PARAM = "DMIN"


def minimum_payout_cents(params: DataFrame) -> DataFrame:
    """The single ``DMIN`` parameter, dollars as decimal text, as integer cents in ``min_cents``.

    Fails unless exactly one ``DMIN`` row exists or when the text is not a number.
    """
    row = exactly_one_row(params.filter(F.col("param_id") == MINIMUM_PARAM).select("param_value"), MINIMUM_PARAM)
    cents = (F.col("param_value").cast("decimal(20,2)") * F.lit(100)).cast("bigint")
    return row.select(cents.alias("min_cents"))


def merchant_totals(unpaid_attributed: DataFrame) -> DataFrame:
    """Unpaid total per merchant: the sum of non-null amounts (refunds subtract), NULL when
    all are null. Partial aggregation happens before the shuffle, so a merchant with a large
    share of the rows adds one row per task, not one per transaction."""
    return unpaid_attributed.groupBy("merchant_id", "title", "bsb", "account").agg(F.sum("amount_cents").alias("total_cents"))


def _with_minimum(totals: DataFrame, params: DataFrame) -> DataFrame:
    return totals.crossJoin(F.broadcast(minimum_payout_cents(params)))


def payable_merchants(totals: DataFrame, params: DataFrame) -> DataFrame:
    """Merchants whose total is strictly above the minimum."""
    return _with_minimum(totals, params).filter(F.col("total_cents") > F.col("min_cents")).drop("min_cents")


def held_balances(totals: DataFrame, params: DataFrame) -> DataFrame:
    """Merchants whose total is at or below the minimum, or NULL: not paid today."""
    keep = F.col("total_cents").isNull() | (F.col("total_cents") <= F.col("min_cents"))
    return _with_minimum(totals, params).filter(keep).drop("min_cents")


def lodgement_ref(day: Column, number: Column) -> Column:
    """``yyyyMMdd`` of the settle date followed by the 7-digit entry number."""
    return F.concat(compact_date(day), F.lpad(number.cast("string"), REF_DIGITS, "0"))


def number_credits(payable: DataFrame) -> DataFrame:
    """Number each day's paid merchants densely from 1 in ``merchant_id`` order.

    ``payable`` carries ``settle_date``. The window holds one row per paid merchant and day,
    never one per transaction, and more than 9,999,999 entries on a day fails the job.
    """
    n = F.row_number().over(Window.partitionBy("settle_date").orderBy("merchant_id"))
    numbered = payable.withColumn("_n", n)
    numbered = fail_if(numbered, F.col("_n") > MAX_ENTRIES_PER_DAY, "more lodgement references in a day than 7 digits allow")
    return numbered.withColumn("lodgement_ref", lodgement_ref(F.col("settle_date"), F.col("_n"))).drop("_n")


def credit_entries(numbered: DataFrame) -> DataFrame:
    """One credit entry per numbered merchant (``merchant_id, title, bsb, account,
    total_cents, settle_date, lodgement_ref``)."""
    return numbered.select(
        "lodgement_ref",
        F.lit(RECORD_TYPE).alias("record_type"),
        "bsb",
        "account",
        F.lit(CREDIT_CODE).alias("txn_code"),
        F.col("total_cents").alias("credit_cents"),
        F.lit(None).cast("bigint").alias("debit_cents"),
        "total_cents",
        "merchant_id",
        "title",
        F.lit(CREDIT_FLAG).alias("bank_flag"),
        F.lit(REMITTER).alias("remitter"),
        F.lit(GST_TAX).alias("gst_tax"),
        "settle_date",
    )


def balancing_debits(credits: DataFrame, organisation: DataFrame, days: DataFrame) -> DataFrame:
    """One debit per day in ``days`` (column ``settle_date``) against the operator's account,
    equal to that day's credits and numbered after them; 0 on a day with no credit.

    The per-day credit summary has one row per day, and the organisation is checked to be
    exactly one row, so both joins are small.
    """
    per_day = credits.groupBy("settle_date").agg(F.sum("credit_cents").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    org = exactly_one_row(organisation.select("account", "title", "bsb"), "organisation")
    debits = days.select("settle_date").join(per_day, "settle_date", "left").crossJoin(F.broadcast(org))
    amount = F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint")
    number = F.coalesce(F.col("_n"), F.lit(0)) + 1
    return debits.select(
        lodgement_ref(F.col("settle_date"), number).alias("lodgement_ref"),
        F.lit(RECORD_TYPE).alias("record_type"),
        "bsb",
        "account",
        F.lit(DEBIT_CODE).alias("txn_code"),
        F.lit(None).cast("bigint").alias("credit_cents"),
        amount.alias("debit_cents"),
        amount.alias("total_cents"),
        F.lit(None).cast("bigint").alias("merchant_id"),
        "title",
        F.lit(DEBIT_FLAG).alias("bank_flag"),
        F.lit(REMITTER).alias("remitter"),
        F.lit(GST_TAX).alias("gst_tax"),
        "settle_date",
    )


def stamp_transactions(unpaid_attributed: DataFrame, credits: DataFrame, *keep: str) -> DataFrame:
    """``txn_nr → lodgement_ref`` for every unpaid transaction of a merchant credited today,
    null and negative amounts included, and the transactions' columns in ``keep``."""
    refs = credits.filter(F.col("merchant_id").isNotNull()).select("merchant_id", "lodgement_ref")
    return unpaid_attributed.select("txn_nr", "merchant_id", *keep).join(refs, "merchant_id").select("txn_nr", "lodgement_ref", *keep)


def settlements_on_date(entries: DataFrame, d) -> DataFrame:
    """Stored entries of one settle date."""
    return entries.filter(F.col("settle_date") == F.lit(d)).select(*SETTLEMENT_COLUMNS)
