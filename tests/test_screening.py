"""Screening day by day adds up to the report over all transactions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cardsettle.operators.fraud import fraud_report
from cardsettle.plans.daily import stage_new
from cardsettle.plans.screening import review_list, screen_new_rows
from cardsettle.sources.store import SettlementStore
from cardsettle.sources.tables import load_tables

from .helpers import rows_of
from .tables import GOLDEN, txn, write_tables

DAYS = [dt.date(2024, 1, 15), dt.date(2024, 1, 16), dt.date(2024, 1, 17)]


def screened(spark, tmp_path, card_txns, days=DAYS):
    """The changes of each day; after each, the list must equal a report over all rows so far."""
    tables = load_tables(spark, write_tables(spark, str(tmp_path / "tables"), **{**GOLDEN, "card_txns": card_txns}))
    store = SettlementStore(spark, str(tmp_path / "store"))
    changes = []
    for d in days:
        stage_new(tables, store, d)
        changes.append(rows_of(screen_new_rows(store)))
        assert rows_of(review_list(store)) == rows_of(fraud_report(store.read("staged")))
        assert screen_new_rows(store).count() == 0
    return changes


def test_a_late_row_settles_a_finding_and_makes_another(spark, tmp_path):
    # Made-up card 7: the payment of 10:00 arrives a day after that of 11:00.
    rows = [
        txn(1, "2024-01-15 18:00:00", 10, 7, "2024-01-15 09:00:00", 1000, 100, 900),
        txn(3, "2024-01-15 18:00:00", 10, 7, "2024-01-15 11:00:00", 700, 100, 600),
        txn(2, "2024-01-16 18:00:00", 10, 7, "2024-01-15 10:00:00", 900, 200, 700),
        txn(4, "2024-01-17 18:00:00", 10, 7, "2024-01-15 10:30:00", 700, 50, 655),
        txn(5, "2024-01-17 18:00:00", 10, 7, "2024-01-17 08:00:00", 600, 50, 550),
    ]
    first, second, third = screened(spark, tmp_path, rows)
    assert first == [(3, 7, "continuity", 900, 700, 1)]
    assert second == [(3, 7, "continuity", 900, 700, -1)]
    assert third == [(3, 7, "continuity", 655, 700, 1), (4, 7, "arithmetic", 650, 655, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_days_add_up_whatever_the_order_of_arrival(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = []  # made-up payments with ties, nulls and few balances, so that findings come and go
    for nr in range(1, 90):
        used = f"2024-01-{rng.randint(13, 17)} {rng.randint(8, 12):02}:00:00"
        old, amount = rng.choice([None, 100, 200]), rng.choice([None, 0, 100])
        rows.append(txn(nr, f"{rng.choice(DAYS)} 18:00:00", 10, rng.choice([None, 1, 2, 3]), rng.choice([None, used, used]), old, amount, rng.choice([None, 0, 100])))
    screened(spark, tmp_path, rows)


def test_days_without_transactions(spark, tmp_path):
    assert screened(spark, tmp_path, [], DAYS[:1]) == [[]]
