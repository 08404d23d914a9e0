"""Settlement where terminals change hands: money goes to the owner on the day of use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.functions.dates import day_of
from cardsettle.operators.dimensions import unique_merchants
from cardsettle.operators.replay import carry_forward, pay_dates, payments_of, period_sql
from cardsettle.operators.settle import minimum_payout_cents


def owners_on(days: DataFrame, owners: DataFrame) -> DataFrame:
    """``terminal_id, use_day, merchant_id``: who owned each terminal on each of its ``days``.

    ``owners`` rows cover ``valid_from`` to ``valid_to``, both included; a null ``valid_to`` has
    no end. Of several rows that cover a day the latest ``valid_from`` counts, then the largest
    merchant. Days that nobody's row covers drop out; repeated rows change nothing.
    """
    covers = (F.col("use_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("use_day") <= F.col("valid_to")))
    latest = F.max(F.struct("valid_from", "merchant_id"))  # a null merchant is the smallest
    return days.join(owners, "terminal_id").filter(covers).groupBy("terminal_id", "use_day").agg(latest.alias("o")).select(
        "terminal_id", "use_day", "o.merchant_id"
    )


def settle_by_owner(first: DataFrame, owners: DataFrame, merchants: DataFrame, params: DataFrame) -> DataFrame:
    """``merchant_id, settle_date, terminal_id, n_txns, paid_cents`` of every payment of the period.

    ``first`` holds first versions with their ``download_day``. They are summed per terminal,
    day of use and download day before anything is joined, so a busy terminal is as cheap as a
    quiet one.
    """
    use_day = F.coalesce(day_of("txn_ts"), F.col("download_day"))
    used = first.filter("terminal_id is not null").groupBy("terminal_id", use_day.alias("use_day"), "download_day").agg(
        F.count("*").alias("n_txns"), F.sum("amount_cents").alias("amount_cents")
    )
    owned = used.join(owners_on(used.select("terminal_id", "use_day").distinct(), owners), ["terminal_id", "use_day"])
    owned = owned.join(unique_merchants(merchants).select("merchant_id"), "merchant_id")
    day_amounts = owned.groupBy("merchant_id", "download_day").agg(F.sum("amount_cents").alias("day_cents"))
    paid = pay_dates(day_amounts, payments_of(carry_forward(day_amounts, minimum_payout_cents(params)))).filter("settle_date is not null")
    return owned.join(paid, ["merchant_id", "download_day"]).groupBy("merchant_id", "settle_date", "terminal_id").agg(
        F.sum("n_txns").alias("n_txns"), F.coalesce(F.sum("amount_cents"), F.lit(0)).cast("bigint").alias("paid_cents")
    )


# Reference SQL (DuckDB): the carry-forward rule of the settled period over historical owners.
def owned_on_the_day(merchant: str) -> str:
    """The condition that ``merchant`` owned the terminal of ``f`` on the day of use."""
    return f"""{merchant}.merchant_id = (
    SELECT o.merchant_id FROM terminal_owners o
    WHERE o.terminal_id = f.terminal_id AND coalesce(CAST(f.txn_ts AS DATE), f.download_day) >= o.valid_from
      AND (o.valid_to IS NULL OR coalesce(CAST(f.txn_ts AS DATE), f.download_day) <= o.valid_to)
    ORDER BY o.valid_from DESC, o.merchant_id DESC NULLS LAST LIMIT 1)"""


_OWNED_ON_THE_DAY = f"""
attributed AS (
  SELECT f.*, m.merchant_id, substr(m.last_name, 1, 32) AS title, m.bsb, m.account
  FROM first_days f JOIN merchants m ON {owned_on_the_day("m")})"""
TERMINAL_OWNERSHIP_HISTORY_SQL = period_sql(
    """
SELECT a.merchant_id, s.settle_date, a.terminal_id, count(*) AS n_txns, CAST(coalesce(sum(a.amount_cents), 0) AS BIGINT) AS paid_cents
FROM attributed a JOIN stamps s ON a.txn_nr = s.txn_nr GROUP BY ALL""",
    attributed=_OWNED_ON_THE_DAY,
)
