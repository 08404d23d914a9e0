"""When merchants can expect their next payment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.operators.replay import SettledPeriod
from cardsettle.operators.settle import minimum_payout_cents

#: A date column ends with the year 9999; later expectations stay empty.
_LAST_DAY = dt.date(9999, 12, 31)


def payout_forecast(period: SettledPeriod, merchants: DataFrame, params: DataFrame, d: dt.date, window_days: int = 28) -> DataFrame:
    """One row per merchant: what is held after ``d`` and the day it should exceed the minimum payout.

    ``period`` is settled through ``d``. The balance is assumed to grow each day by the mean of
    the last ``window_days`` download days; without growth no day is expected.
    """
    amount, recent = F.col("amount_cents"), F.col("download_day") > F.lit(d - dt.timedelta(days=window_days))
    takings = period.attributed.groupBy("merchant_id").agg(
        F.coalesce(F.sum(amount), F.lit(0)).alias("taken"), F.coalesce(F.sum(F.when(recent, amount)), F.lit(0)).alias("recent_cents")
    )
    paid = period.payments.groupBy("merchant_id").agg(F.sum("credit_cents").alias("paid"))
    rows = merchants.select("merchant_id").join(takings, "merchant_id", "left").join(paid, "merchant_id", "left").fillna(0)
    rows = rows.crossJoin(F.broadcast(minimum_payout_cents(params))).withColumn("held_cents", F.col("taken") - F.col("paid"))
    # Whole-number division: the first day on which the balance is strictly above the minimum.
    days = F.expr(f"(min_cents - held_cents) * {window_days} div recent_cents + 1")
    expected = F.when((F.col("recent_cents") > 0) & (days <= (_LAST_DAY - d).days), F.date_add(F.lit(d), days.cast("int")))
    return rows.select("merchant_id", "held_cents", "recent_cents", expected.alias("expected_date"))



def debit_forecast(payments: DataFrame, d: dt.date, n_days: int = 31, weeks: int = 6) -> DataFrame:
    """``day, forecast_cents``: what the operator's account needs on each of the ``n_days`` after ``d``.

    ``payments`` (``settle_date, credit_cents``) are settled through ``d``. A day needs what its
    weekday took on average in the last ``weeks`` weeks; days without payments count as 0.
    """
    spark = payments.sparkSession
    start = d - dt.timedelta(days=7 * weeks)
    recent = payments.filter((F.col("settle_date") > F.lit(start)) & (F.col("settle_date") <= F.lit(d)))
    usual = recent.groupBy(F.dayofweek("settle_date").alias("weekday")).agg(F.sum("credit_cents").alias("cents"))
    days = spark.range(1, n_days + 1).select(F.date_add(F.lit(d), F.col("id").cast("int")).alias("day"))
    forecast = F.round(F.coalesce(F.col("cents"), F.lit(0)) / F.lit(weeks)).cast("bigint")
    return days.withColumn("weekday", F.dayofweek("day")).join(usual, "weekday", "left").select("day", forecast.alias("forecast_cents"))
