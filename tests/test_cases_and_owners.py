"""Investigation cases, terminals that change hands, the catch-up of missed days and the money audit."""

from __future__ import annotations

import datetime as dt

import pytest
from cardsettle.operators.fraud import card_float_daily, fraud_cases
from cardsettle.operators.ownership import owners_on
from cardsettle.plans.backfill import run_backfill
from cardsettle.plans.daily import run_daily_settlement
from cardsettle.schemas import FEED_SCHEMA, OWNERS_SCHEMA
from cardsettle.sources.store import SettlementStore
from cardsettle.sources.tables import load_tables
from cardsettle.streaming.ingest import FeedStream

from .tables import GOLDEN, txn, write_tables

DAY1, DAY2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)


def test_cases_follow_chains_of_cards_and_terminals(spark):
    day = "2024-01-15 09:00:00"
    rows = [
        txn(9, day, 1, 100, day, 50, 10, 45),
        txn(5, day, 1, 200, day, 50, 10, 41),
        txn(7, day, 2, 200, day, 50, 10, 0),
        txn(3, day, 2, None, day, 50, 10, 41),
        txn(8, day, None, None, day, 50, 10, 41),
        txn(1, day, 1, 100, day, 50, 10, 40),  # adds up and links nothing
    ]
    found = {r.txn_nr: (r.case_id, r.difference_cents) for r in fraud_cases(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert found == {9: (3, 5), 5: (3, 1), 7: (3, -40), 3: (3, 1), 8: (8, 1)}


def test_card_float_keeps_quiet_days_and_counts_unknown_balances_as_nothing(spark):
    rows = [
        txn(1, None, 1, 100, "2024-01-01 09:00:00", 0, 0, 500),
        txn(2, None, 1, 100, "2024-01-01 09:00:00", 0, 0, 400),
        txn(3, None, 1, 200, "2024-01-03 09:00:00", 0, 0, -50),
        txn(4, None, 1, 100, "2024-01-04 09:00:00", 0, 0, None),
    ]
    days = card_float_daily(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("day").collect()
    assert [(r.day.day, r.n_cards, r.float_cents) for r in days] == [(1, 1, 400), (2, 1, 400), (3, 2, 350), (4, 2, -50)]


def test_latest_owner_of_the_day_counts(spark):
    def d(n):
        return dt.date(2024, 1, n)

    owners = [(1, 10, d(1), d(5)), (1, 20, d(5), None), (1, 15, d(5), None), (1, 20, d(5), None), (1, None, d(8), d(8))]
    days = spark.createDataFrame([(1, d(n)) for n in (4, 5, 8, 9)] + [(1, dt.date(2023, 1, 1)), (2, d(1))], "terminal_id long, use_day date")
    found = owners_on(days, spark.createDataFrame(owners, OWNERS_SCHEMA)).collect()
    assert {r.use_day.day: r.merchant_id for r in found} == {4: 10, 5: 20, 8: None, 9: 20} and len(found) == 4


def test_only_run_days_settle_and_the_next_daily_run_goes_on_from_there(spark, tmp_path):
    tables = load_tables(spark, write_tables(spark, str(tmp_path / "tables"), **GOLDEN))
    store = SettlementStore(spark, str(tmp_path / "store"))
    entries = run_backfill(tables, store, run_days=[DAY1]).collect()
    assert sorted(e.total_cents for e in entries) == [2500, 4050, 6550]
    assert sorted(r.txn_nr for r in store.carried_rows().collect()) == [3, 5]
    after = run_daily_settlement(tables, store, DAY2).collect()
    assert sorted(e.total_cents for e in after) == [2001, 2001]
    assert sorted(r.txn_nr for r in store.carried_rows().collect()) == [5, 7]


def test_stream_refuses_two_first_versions(spark, tmp_path):
    day = "2024-01-15 09:00:00"
    rows = spark.createDataFrame([txn(1, day, 1, 1, day, 50, 10, 40), txn(1, day, 1, 1, day, 50, 20, 30)], FEED_SCHEMA)
    with pytest.raises(Exception, match="conflicting first versions"):
        FeedStream(spark, str(tmp_path), derived=()).process_batch(rows, 0, None, None)
