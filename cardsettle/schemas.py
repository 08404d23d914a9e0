"""Schemas of the input tables and of the tables the settlement jobs write.

Money is integer cents (bigint) everywhere; it becomes a decimal only for display.
Timestamps are wall-clock ``timestamp_ntz`` so that days never shift with a session zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("txn_nr", T.LongType()),
        T.StructField("download_ts", T.TimestampNTZType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("txn_ts", T.TimestampNTZType()),
        T.StructField("old_cents", T.LongType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("new_cents", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_code", T.StringType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

TERMINALS_SCHEMA = T.StructType(
    [
        T.StructField("terminal_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("terminal_type", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("installed", T.DateType()),
    ]
)

OWNERS_SCHEMA = T.StructType(
    [
        T.StructField("terminal_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

MERCHANTS_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("bsb", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("onboarded", T.DateType()),
    ]
)

ORGANISATION_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("bsb", T.StringType()),
    ]
)

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("param_id", T.StringType()),
        T.StructField("param_value", T.StringType()),
    ]
)

RUN_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("event_seq", T.IntegerType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)

# One settlement entry: a credit to a merchant or the day's balancing debit.
SETTLEMENT_SCHEMA = T.StructType(
    [
        T.StructField("lodgement_ref", T.StringType()),
        T.StructField("record_type", T.IntegerType()),
        T.StructField("bsb", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("txn_code", T.IntegerType()),
        T.StructField("credit_cents", T.LongType()),
        T.StructField("debit_cents", T.LongType()),
        T.StructField("total_cents", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("bank_flag", T.StringType()),
        T.StructField("remitter", T.StringType()),
        T.StructField("gst_tax", T.StringType()),
        T.StructField("settle_date", T.DateType()),
    ]
)
SETTLEMENT_COLUMNS = [f.name for f in SETTLEMENT_SCHEMA.fields]

LODGEMENT_SCHEMA = T.StructType(
    [
        T.StructField("txn_nr", T.LongType()),
        T.StructField("lodgement_ref", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
    ]
)
