"""What a settled period would have paid with later knowledge, and with other minimum payouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.functions.dates import day_of
from cardsettle.operators.dimensions import unique_merchants
from cardsettle.operators.ownership import owned_on_the_day, owners_on
from cardsettle.operators.replay import SettledPeriod, carry_forward, pay_dates, payments_of, period_sql
from cardsettle.session import stored

MINIMUMS_CENTS = (0, 1000, 2000, 5000, 10_000, 20_000, 50_000)


def final_amounts(feed: DataFrame) -> DataFrame:
    """``txn_nr, final_cents``: the known amount of the latest download; of equal ones the smallest."""
    latest = F.max(F.when(F.col("amount_cents").isNotNull(), F.struct("download_ts", (-F.col("amount_cents")).alias("minus"))))
    return feed.groupBy("txn_nr").agg(latest.alias("l")).select("txn_nr", F.coalesce(-F.col("l.minus"), F.lit(0)).alias("final_cents"))


def true_up(period: SettledPeriod, feed: DataFrame, owners: DataFrame, merchants: DataFrame) -> DataFrame:
    """``merchant_id, paid_cents, due_cents, adjustment_cents`` over all paid transactions.

    A transaction is due, at its final amount, to whoever owned the terminal on the day of use;
    if that is no known merchant, to nobody. A negative adjustment is to be repaid.
    """
    use_day = F.coalesce(day_of("txn_ts"), F.col("download_day"))
    paid = period.paid.select("txn_nr", "terminal_id", use_day.alias("use_day"))
    # Summed per terminal and day before owners are looked up, so that a busy terminal is one row.
    # Stored, as both the days to look up and the amounts come from these sums.
    used = stored(paid.join(final_amounts(feed), "txn_nr").groupBy("terminal_id", "use_day").agg(F.sum("final_cents").alias("cents")), "terminal-days")
    due = used.join(owners_on(used.select("terminal_id", "use_day"), owners), ["terminal_id", "use_day"])
    due = due.join(unique_merchants(merchants).select("merchant_id"), "merchant_id").select("merchant_id", F.lit(0).alias("paid"), F.col("cents").alias("due"))
    both = due.unionByName(period.payments.select("merchant_id", F.col("credit_cents").alias("paid"), F.lit(0).alias("due")))
    totals = both.groupBy("merchant_id").agg(F.sum("paid").cast("bigint").alias("paid_cents"), F.sum("due").cast("bigint").alias("due_cents"))
    return totals.withColumn("adjustment_cents", F.col("due_cents") - F.col("paid_cents"))


def minimum_comparison(day_amounts: DataFrame, minimums_cents: Sequence[int] = MINIMUMS_CENTS) -> DataFrame:
    """``min_cents, n_payments, paid_cents, held_cents, mean_wait_days``: the period settled with each minimum.

    ``day_amounts`` has ``n_txns`` and the sum of each merchant and download day, so each
    further minimum costs a pass over merchant days, not over transactions.
    """
    minimums = day_amounts.sparkSession.createDataFrame([(m,) for m in minimums_cents], "min_cents bigint")
    after = carry_forward(day_amounts, minimums)
    sums = after.groupBy("min_cents").agg(
        F.count("settle_date").alias("n_payments"), F.sum("credit_cents").alias("paid_cents"), F.sum("held_cents").alias("held_cents")
    )
    days = day_amounts.crossJoin(F.broadcast(minimums))
    waits = pay_dates(days, payments_of(after, "min_cents"), "min_cents").join(day_amounts, ["merchant_id", "download_day"]).filter("settle_date is not null")
    wait = F.sum(F.datediff("settle_date", "download_day") * F.col("n_txns")) / F.sum("n_txns")
    found = minimums.join(sums, "min_cents", "left").join(waits.groupBy("min_cents").agg(wait.alias("mean_wait_days")), "min_cents", "left")
    return found.select("min_cents", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_payments", "paid_cents", "held_cents")], "mean_wait_days")


# Reference SQL (DuckDB).
SETTLEMENT_TRUE_UP_SQL = period_sql(
    f"""
SELECT merchant_id, CAST(sum(paid) AS BIGINT) AS paid_cents, CAST(sum(due) AS BIGINT) AS due_cents, CAST(sum(due) - sum(paid) AS BIGINT) AS adjustment_cents
FROM (
  SELECT a.merchant_id, coalesce(a.amount_cents, 0) AS paid, 0 AS due FROM attributed a JOIN stamps s ON a.txn_nr = s.txn_nr
  UNION ALL
  SELECT m.merchant_id, 0, coalesce((SELECT c.amount_cents FROM card_txns c WHERE c.txn_nr = f.txn_nr AND c.amount_cents IS NOT NULL
                                     ORDER BY c.download_ts DESC NULLS LAST, c.amount_cents LIMIT 1), 0)
  FROM first_days f JOIN stamps s ON f.txn_nr = s.txn_nr JOIN merchants m ON {owned_on_the_day("m")})
GROUP BY merchant_id"""
)


def _with_minimum(cents: int) -> str:
    return period_sql(f"""
SELECT CAST({cents} AS BIGINT) AS min_cents, (SELECT count(*) FROM payments) AS n_payments,
       CAST((SELECT coalesce(sum(credit_cents), 0) FROM payments) AS BIGINT) AS paid_cents,
       CAST((SELECT coalesce(sum(amount_cents), 0) FROM attributed WHERE txn_nr NOT IN (SELECT txn_nr FROM stamps)) AS BIGINT) AS held_cents,
       (SELECT avg(s.settle_date - a.download_day) FROM attributed a JOIN stamps s ON a.txn_nr = s.txn_nr) AS mean_wait_days""", minimum=f"SELECT {cents} AS min_cents")


MINIMUM_PAYOUT_COMPARISON_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_with_minimum(cents)})" for cents in MINIMUMS_CENTS)
