"""Missed days are caught up, and days do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from cardsettle.functions.dates import hour_start
from cardsettle.operators import feed, fraud
from cardsettle.operators.forecast import payout_forecast
from cardsettle.operators.replay import settle_period
from cardsettle.plans.backfill import run_backfill
from cardsettle.plans.daily import run_daily_settlement
from cardsettle.sources.store import SettlementStore
from cardsettle.sources.tables import load_tables

from .tables import GOLDEN, write_tables

DAY1, DAY2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)


def test_a_missed_day_is_paid_by_the_next_run(spark, tmp_path):
    tables = load_tables(spark, write_tables(spark, str(tmp_path / "tables"), **GOLDEN))
    entries = run_daily_settlement(tables, SettlementStore(spark, str(tmp_path / "store")), DAY2).orderBy("lodgement_ref").collect()
    assert [(e.credit_cents, e.debit_cents) for e in entries] == [(2800, None), (2001, None), (4050, None), (None, 8851)]


def test_backfill_writes_a_debit_for_every_day_and_can_stop_early(spark, tmp_path):
    tables = load_tables(spark, write_tables(spark, str(tmp_path / "tables"), **GOLDEN))
    entries = run_backfill(tables, SettlementStore(spark, str(tmp_path / "store")), through=DAY1).collect()
    assert sorted((e.settle_date, e.debit_cents) for e in entries if e.debit_cents is not None)[-1] == (DAY1, 6550)


def test_backfill_refuses_missing_bank_details(spark, tmp_path):
    tables = load_tables(spark, write_tables(spark, str(tmp_path / "tables"), **GOLDEN))
    without = tables.merchants.selectExpr("merchant_id", "last_name", "first_name", "cast(null as string) as bsb", "account", "onboarded")
    store = SettlementStore(spark, str(tmp_path / "store"))
    with pytest.raises(Exception, match="bank file"):
        run_backfill(type(tables)(**{**vars(tables), "merchants": without}), store)
    assert store.committed_run_ids() == []


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Sydney"])
def test_days_and_hours_are_wall_clock(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = spark.sql(
            """SELECT txn_nr, cast(ts AS timestamp_ntz) AS download_ts, cast(ts AS timestamp_ntz) AS txn_ts, 1L AS card_id, txn_nr AS new_cents
            FROM VALUES (1L, '2024-03-10 02:30:00'), (2L, '2024-03-10 23:59:59.999999'), (3L, '2024-03-11 00:00:00') AS t(txn_nr, ts)"""
        )
        assert [r.txn_nr for r in feed.visible_on(rows, dt.date(2024, 3, 10)).collect()] == [1, 2]
        assert [r.h for r in rows.select(hour_start("txn_ts").alias("h")).collect()][:2] == [dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 23)]
        assert fraud.card_balance_as_of(rows, dt.datetime(2024, 3, 11)).first().balance_cents == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_every_transaction_gets_a_score(spark):
    rows = [(k, 1, 1, dt.datetime(2024, 1, 1, 9), 1000, 100 + k % 7, None) for k in range(40)]
    rows += [(90, 1, 1, None, 5, None, 5), (91, 2, None, None, None, 90_000, None), (92, None, 1, None, 10, 104, 7)]
    schema = "txn_nr long, card_id long, terminal_id long, txn_ts timestamp_ntz, old_cents long, amount_cents long, new_cents long"
    terminals = spark.createDataFrame([(1, 1, "TICKET")], "terminal_id long, merchant_id long, terminal_type string")
    scores = {r.txn_nr: r.score for r in fraud.anomaly_scores(spark.createDataFrame(rows, schema), terminals).collect()}
    assert len(scores) == 43 and all(0 <= s < 1 for s in scores.values())
    assert scores[91] > max(scores[k] for k in range(40)) and scores[92] > scores[0]


def test_payout_forecast(spark, tmp_path):
    tables = load_tables(spark, write_tables(spark, str(tmp_path / "tables"), **GOLDEN))
    rows = payout_forecast(settle_period(tables, through=DAY1), tables.merchants, tables.params, DAY1).collect()
    assert {r.merchant_id: (r.held_cents, r.recent_cents, r.expected_date) for r in rows} == {
        1: (0, 2500, dt.date(2024, 2, 7)),
        2: (2000, 2000, dt.date(2024, 1, 16)),
        3: (0, 4050, dt.date(2024, 1, 29)),
        4: (0, 0, None),
    }
