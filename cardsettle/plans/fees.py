"""The monthly fee billing job: charge each merchant its percentage fee and book the
direct debits, with one offsetting operator credit per month.

Fees and their debit entries are written as tables of their own, partitioned by month,
with dynamic partition overwrite: billing the same months again replaces those months and
nothing else. They never enter the daily settlement entries, so each settled day keeps
exactly one debit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsettle.operators.dimensions import attribute_merchants
from cardsettle.operators.feed import first_versions
from cardsettle.operators.fees import fee_debits, monthly_fees
from cardsettle.sources.tables import Tables


def run_monthly_fee_billing(tables: Tables, out_dir: str, rate_bps: int) -> DataFrame:
    """Compute, write and return the fee debits and operator credits of every month."""
    spark = tables.feed.sparkSession
    attributed = attribute_merchants(first_versions(tables.feed), tables.terminals, tables.merchants)
    fees = monthly_fees(attributed, rate_bps)
    fees.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{out_dir}/monthly_fees")
    stored_fees = spark.read.parquet(f"{out_dir}/monthly_fees").select("merchant_id", "month", "turnover_cents", "fee_cents")
    entries = fee_debits(stored_fees, tables.merchants, tables.organisation)
    entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{out_dir}/fee_debits")
    return spark.read.parquet(f"{out_dir}/fee_debits").select("month", "merchant_id", "bsb", "account", "debit_cents", "credit_cents")
