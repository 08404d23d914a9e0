"""Bank files read as the bank would, stored takings, staging alone, and the fold over many days."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from cardsettle.operators import trueup
from cardsettle.operators.postings import file_checks, post
from cardsettle.operators.replay import carry_forward, pay_dates, payments_of, settle_period
from cardsettle.plans import queries as q
from cardsettle.plans.daily import run_daily_settlement, stage_new, staged_with_references, unpaid_on
from cardsettle.sources.bankfiles import read_bank_files
from cardsettle.sources.store import SettlementStore
from cardsettle.sources.tables import load_tables

from .tables import GOLDEN, write_tables

DAY1, DAY2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)


@pytest.fixture
def folder(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"), **GOLDEN)


def test_files_that_do_not_add_up_are_set_aside(spark, folder, tmp_path):
    store = SettlementStore(spark, str(tmp_path / "store"))
    tables = load_tables(spark, folder)
    for day in (DAY1, DAY2):
        run_daily_settlement(tables, store, day)
    assert sorted(map(tuple, post(read_bank_files(spark, store.bank_file_dir())).collect())) == [
        ("012345", "111111111", 1, 2500, 0), ("062000", "222222222", 1, 2001, 0),
        ("083004", "333333333", 1, 4050, 0), ("099001", "000000001", 2, 0, 8551),
    ]
    path = f"{store.bank_file_dir()}/SETTLE_DS_15012024.dat"
    with open(path, encoding="utf-8") as file:
        good = file.read()
    damaged = {  # made up from a good file
        "no longer balances": good.replace("500000002500", "500000002501"), "lacks its trailer": good[: good.index("7999")],
        "has a letter in an amount": good.replace("500000002500", "50000000250O"), "lost a record": "".join(good.splitlines(True)[:1] + good.splitlines(True)[2:]),
    }
    rows = [(name, line) for name, text in {**damaged, "good": good}.items() for line in text.splitlines()]
    lines = spark.createDataFrame(rows, "file string, line string")
    reasons = {r.file: r.reason for r in file_checks(lines).collect()}
    assert reasons.pop("good") is None and len(reasons) == 4 and all(reasons.values())
    assert post(lines).agg(F.sum("n_entries")).first()[0] == 3


def test_staging_twice_adds_nothing_and_the_rows_are_settled_later(spark, folder, tmp_path):
    tables, store = load_tables(spark, folder), SettlementStore(spark, str(tmp_path / "store"))
    assert sorted(r.txn_nr for r in stage_new(tables, store, DAY1).collect()) == [1, 2, 3, 4, 5]
    assert stage_new(tables, store, DAY1).count() == 0
    assert store.read("staged").count() == 5 and store.committed_run_ids() == []
    entries = run_daily_settlement(tables, store, DAY1).collect()
    assert {e.merchant_id: e.credit_cents for e in entries if e.merchant_id} == {1: 2500, 3: 4050}
    assert {r.txn_nr for r in staged_with_references(store).filter("lodgement_ref is null").collect()} == {3, 5}


def test_totals_come_from_stored_takings(spark, folder, tmp_path):
    tables, store = load_tables(spark, folder), SettlementStore(spark, str(tmp_path / "store"))
    for day in (DAY1, DAY2):
        run_daily_settlement(tables, store, day)
        totals = unpaid_on(tables, store, day)
        assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, q.merchant_totals(spark, folder, day).collect()))
    assert all("merchant_days" in name or "merchants" in name or "settle_params" in name for name in totals.inputFiles())


def _days(spark, n):
    days = spark.range(n).select(F.date_add(F.lit(dt.date(1900, 1, 1)), F.col("id").cast("int")).alias("download_day"))
    merchants = spark.range(40).select(F.col("id").alias("merchant_id"))
    return merchants.crossJoin(days).withColumn("day_cents", F.lit(60).cast("bigint"))


def test_ten_times_the_days_take_about_ten_times_as_long(spark):
    minimum = spark.createDataFrame([(100,)], "min_cents bigint")
    spent = {}
    for n in (200, 2000, 20_000):
        start = time.perf_counter()
        after = carry_forward(_days(spark, n), minimum)
        sums = after.agg(F.count("settle_date"), F.sum("credit_cents"), F.count("held_cents")).first()
        spent[n] = time.perf_counter() - start
        assert tuple(sums) == (40 * (n // 2), 40 * (n // 2) * 120, 0)
    assert spent[20_000] < 30 * max(spent[2000], 0.5)


def test_pay_dates(spark):
    day = [dt.date(2024, 1, k) for k in range(1, 6)]
    amounts = spark.createDataFrame([(1, day[0], 50), (1, day[1], None), (1, day[2], 51), (1, day[4], 7), (2, day[0], None)], "merchant_id long, download_day date, day_cents long")
    after = carry_forward(amounts, spark.createDataFrame([(100,)], "min_cents bigint"))
    assert {(r.merchant_id, r.settle_date, r.credit_cents, r.held_cents) for r in after.collect()} == {(1, day[2], 101, None), (1, None, None, 7), (2, None, None, None)}
    dates = pay_dates(amounts, payments_of(after))
    assert {(r.merchant_id, r.download_day): r.settle_date for r in dates.collect()} == {
        (1, day[0]): day[2], (1, day[1]): day[2], (1, day[2]): day[2], (1, day[4]): None, (2, day[0]): None,
    }


def test_true_up_looks_up_paid_transactions_once(spark, folder, monkeypatch):
    plans = []
    monkeypatch.setattr(trueup, "stored", lambda df, label: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    since = dt.date(2020, 1, 1)
    # Made-up owners: terminal 10 went to merchant 2, and nobody known owned terminal 30.
    owners = spark.createDataFrame(
        [(10, 2, since, None), (11, 1, since, None), (20, 2, since, None), (30, 9, since, None)], "terminal_id long, merchant_id long, valid_from date, valid_to date"
    )
    t = load_tables(spark, folder)
    found = trueup.true_up(settle_period(t), t.feed, owners, t.merchants)
    assert sorted(map(tuple, found.collect())) == [(1, 2500, 1000, -1500), (2, 2001, 3501, 1500), (3, 4050, 0, -4050)]
    assert plans[0].count("Join Inner, (txn_nr") == 1
