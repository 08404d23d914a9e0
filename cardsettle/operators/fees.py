"""Monthly merchant fees, the direct debits that collect them, and merchant statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.functions.checks import exactly_one_row
from cardsettle.functions.dates import month_of
from cardsettle.operators.dimensions import unique_merchants


def monthly_turnover(attributed: DataFrame) -> DataFrame:
    """Per merchant and month of use: the sum of non-null amounts, 0 when all are null."""
    rows = attributed.filter(F.col("txn_ts").isNotNull())
    return rows.groupBy("merchant_id", month_of("txn_ts").alias("month")).agg(
        F.coalesce(F.sum("amount_cents"), F.lit(0)).cast("bigint").alias("turnover_cents")
    )


def monthly_fees(attributed: DataFrame, rate_bps: int) -> DataFrame:
    """Turnover and the fee of ``rate_bps`` basis points on it, rounded once to whole cents
    with halves away from zero (decimal arithmetic, never floating point)."""
    if rate_bps is None:
        raise ValueError("rate_bps is required")
    fee = F.round(F.col("turnover_cents").cast("decimal(38,0)") * F.lit(rate_bps) / F.lit(10000), 0).cast("bigint")
    return monthly_turnover(attributed).withColumn("fee_cents", fee)


def fee_debits(fees: DataFrame, merchants: DataFrame, organisation: DataFrame) -> DataFrame:
    """A direct debit per merchant and month with a positive fee, and one organisation
    credit per month for their sum."""
    details = unique_merchants(merchants).select("merchant_id", "bsb", "account")
    debits = fees.filter(F.col("fee_cents") > 0).join(details, "merchant_id", "left").select(
        "month", "merchant_id", "bsb", "account", F.col("fee_cents").alias("debit_cents"), F.lit(None).cast("bigint").alias("credit_cents")
    )
    org = exactly_one_row(organisation.select("bsb", "account"), "organisation")
    credits = debits.groupBy("month").agg(F.sum("debit_cents").alias("credit_cents")).crossJoin(F.broadcast(org)).select(
        "month", F.lit(None).cast("bigint").alias("merchant_id"), "bsb", "account", F.lit(None).cast("bigint").alias("debit_cents"), F.col("credit_cents").cast("bigint")
    )
    return debits.unionByName(credits)


def merchant_statement(payments: DataFrame, fees: DataFrame) -> DataFrame:
    """Per merchant and month: deposits banked and fees charged. ``payments`` is
    ``merchant_id, settle_date, credit_cents``."""
    banked = payments.groupBy("merchant_id", F.trunc("settle_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_deposits"), F.sum("credit_cents").alias("banked_cents")
    )
    charged = fees.select("merchant_id", "month", "fee_cents")
    both = banked.join(charged, ["merchant_id", "month"], "full")
    out = both.select(
        "merchant_id",
        "month",
        F.coalesce(F.col("n_deposits"), F.lit(0)).cast("bigint").alias("n_deposits"),
        F.coalesce(F.col("banked_cents"), F.lit(0)).cast("bigint").alias("banked_cents"),
        F.coalesce(F.col("fee_cents"), F.lit(0)).cast("bigint").alias("fee_cents"),
    )
    return out.withColumn("net_cents", F.col("banked_cents") - F.col("fee_cents"))


# Reference SQL (DuckDB) for fees at 150 basis points.
def _fees_sql() -> dict[str, str]:
    from cardsettle.operators.replay import period_sql

    fees_cte = """
SELECT merchant_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS turnover_cents,
       CAST(round(CAST(coalesce(sum(amount_cents), 0) AS DECIMAL(38, 0)) * 150 / 10000, 0) AS BIGINT) AS fee_cents
FROM attributed WHERE txn_ts IS NOT NULL GROUP BY 1, 2"""
    debits = f"""
SELECT f.month, f.merchant_id, m.bsb, m.account, f.fee_cents AS debit_cents, CAST(NULL AS BIGINT) AS credit_cents
FROM ({fees_cte}) f JOIN merchants m ON f.merchant_id = m.merchant_id WHERE f.fee_cents > 0"""
    return {
        "fees": period_sql(fees_cte),
        "debits": period_sql(f"""
{debits}
UNION ALL
SELECT month, CAST(NULL AS BIGINT), o.bsb, o.account, CAST(NULL AS BIGINT), CAST(sum(debit_cents) AS BIGINT)
FROM ({debits}) d CROSS JOIN organisation o GROUP BY month, o.bsb, o.account"""),
        "statement": period_sql(f"""
SELECT coalesce(b.merchant_id, f.merchant_id) AS merchant_id, coalesce(b.month, f.month) AS month,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_deposits, CAST(coalesce(b.banked, 0) AS BIGINT) AS banked_cents,
       CAST(coalesce(f.fee_cents, 0) AS BIGINT) AS fee_cents,
       CAST(coalesce(b.banked, 0) - coalesce(f.fee_cents, 0) AS BIGINT) AS net_cents
FROM (SELECT merchant_id, CAST(date_trunc('month', settle_date) AS DATE) AS month, count(*) AS n, sum(credit_cents) AS banked
      FROM payments GROUP BY 1, 2) b
FULL OUTER JOIN ({fees_cte}) f ON b.merchant_id = f.merchant_id AND b.month = f.month"""),
    }


_FEES_SQL = _fees_sql()
MONTHLY_FEES_SQL = _FEES_SQL["fees"]
FEE_DEBITS_SQL = _FEES_SQL["debits"]
MONTHLY_FEE_BILLING_SQL = FEE_DEBITS_SQL
MERCHANT_STATEMENT_SQL = _FEES_SQL["statement"]
