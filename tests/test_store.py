"""Runs that meet, files read once, numbers found without a shuffle of history, and merged folders."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cardsettle.plans.compact import compact, rows_by_day
from cardsettle.plans.daily import DailyRun, finish, run_daily_settlement, run_simultaneously
from cardsettle.schemas import FEED_SCHEMA
from cardsettle.sources import files
from cardsettle.sources.store import Overtaken, SettlementStore
from cardsettle.sources.tables import load_tables, read_feed

from .tables import GOLDEN, txn, write_tables

DAY1, DAY2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)
TABLES = ("staged", "carried", "settlements", "lodgements", "merchant_days", "feed_files", "successes")


@pytest.fixture
def tables(spark, tmp_path):
    return load_tables(spark, write_tables(spark, str(tmp_path / "tables"), **GOLDEN))


@pytest.fixture
def store(spark, tmp_path):
    return SettlementStore(spark, str(tmp_path / "store"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def folders(store, table):
    path = store.path(table)
    return sorted(os.listdir(path)) if os.path.isdir(path) else []


def test_one_of_many_writers_creates_a_file(spark, tmp_path):
    path = f"{tmp_path}/claim"
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda k: files.create_new(spark, path, str(k)), range(16)))
    assert won.count(True) == 1 and files.read_text(spark, path) == str(won.index(True))
    assert os.listdir(tmp_path) == ["claim"]


def test_of_two_runs_at_once_one_settles_and_the_other_leaves_nothing(tables, store, spark, tmp_path):
    alone = SettlementStore(spark, str(tmp_path / "alone"))
    expected = rows(run_daily_settlement(tables, alone, DAY1))
    assert rows(run_simultaneously(tables, store, DAY1)) == expected
    events = store.events().collect()
    assert len({e.run_id for e in events}) == 2
    assert sorted(str(e.outcome) for e in events) == ["Fail", "None", "None", "Success"]
    assert all(len(folders(store, table)) == 1 for table in TABLES)
    assert rows(run_daily_settlement(tables, store, DAY2)) == rows(run_daily_settlement(tables, alone, DAY2))


def test_a_run_that_was_overtaken_stops(tables, store):
    late = DailyRun(tables, store, DAY1)
    late.start()
    run_daily_settlement(tables, store, DAY1)
    with pytest.raises(Overtaken):
        finish(late)
    assert store.committed_run_ids() == [late.run_id + 1]
    assert store.read("staged").count() == 5


def test_a_finished_file_is_never_opened_again(spark, tables, store, tmp_path):
    feed = str(tmp_path / "feed")
    new = GOLDEN["card_txns"]
    spark.createDataFrame(new[:5], FEED_SCHEMA).coalesce(1).write.parquet(feed)
    run_daily_settlement(replace(tables, feed=read_feed(spark, feed)), store, DAY1)
    [old] = [name for name in os.listdir(feed) if name.endswith(".parquet")]
    # The next file repeats a number, and has a row without a download time.
    undated = txn(8, None, 10, 100, "2024-01-14 09:00:00", 9000, 5000, 4000)
    spark.createDataFrame([*new[5:], new[0], undated], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    later = read_feed(spark, feed)
    with open(f"{feed}/{old}", "r+b") as file:  # made unreadable on purpose
        file.write(b"\0" * 200)
    entries = run_daily_settlement(replace(tables, feed=later), store, DAY2).collect()
    assert {e.merchant_id: e.credit_cents for e in entries if e.merchant_id} == {1: 5300, 2: 2001}
    assert sorted(r.txn_nr for r in store.read("staged").collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert store.read("feed_files").count() == 2


def test_a_file_with_later_rows_stays_open(tables, store):
    run_daily_settlement(tables, store, DAY1)
    assert store.read("feed_files").count() == 0
    run_daily_settlement(tables, store, DAY2)
    assert store.read("feed_files").count() == 1


def test_history_is_not_shuffled_to_find_seen_numbers(spark, store, monkeypatch):
    from cardsettle.sources import seen

    monkeypatch.setattr(seen, "NUMBERS_PER_BLOCK", 100)
    for part in range(3):
        store.seen.add(spark.range(part * 100, part * 100 + 150).withColumnRenamed("id", "txn_nr"), f"p{part}")
    assert store.seen.read(["p0", "p2"]).count() == 300
    old = store.seen.read(["p0", "p1", "p2"], [2, 3])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large history
        fresh = spark.range(190, 400).select(F.col("id").alias("txn_nr")).filter("txn_nr >= 200").join(old, "txn_nr", "left_anti")
        assert [r[0] for r in fresh.agg(F.min("txn_nr")).collect()] == [350]
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert {name.split("block=")[1][0] for name in old.inputFiles()} == {"2", "3"}


def test_merging_changes_no_row_and_runs_go_on(tables, store, spark, tmp_path):
    run_daily_settlement(tables, store, DAY1)
    under_way = DailyRun(tables, store, DAY2)
    under_way.start()
    finish(under_way)
    before = {table: rows(store.read(table)) for table in TABLES}
    old = store.snapshot()
    assert compact(store) == ["staged", "settlements", "lodgements", "merchant_days"]
    assert {table: rows(store.read(table)) for table in TABLES} == before
    assert {table: len(store.snapshot().tables[table]) for table in ("staged", "lodgements")} == {"staged": 1, "lodgements": 1}
    assert rows(store.read("staged", old)) == before["staged"]  # for a reader that started earlier
    assert compact(store) == []
    assert {(r.table_name, r.business_date): r.n_rows for r in rows_by_day(store).collect()} == {
        ("staged", DAY1): 5, ("staged", DAY2): 2, ("settlements", DAY1): 3, ("settlements", DAY2): 2, ("lodgements", DAY1): 3, ("lodgements", DAY2): 2,
    }
    waiting = DailyRun(tables, store, dt.date(2024, 1, 17))
    waiting.start()
    compact(store, file_bytes=1)
    finish(waiting)
    assert len(store.committed_run_ids()) == 3


def test_a_merged_file_is_small_enough_for_one_task_to_sort(tables, store, monkeypatch):
    run_daily_settlement(tables, store, DAY1)
    run_daily_settlement(tables, store, DAY2)
    before = rows(store.read("staged"))
    # Made-up sizes: two folders with 96 MB in 8 files each.
    monkeypatch.setattr(files, "size_and_count", lambda spark, folder: (96 << 20, 8))
    assert compact(store, ("staged",)) == ["staged"]
    assert len(store.read("staged").inputFiles()) == 3
    assert rows(store.read("staged")) == before


def test_a_merge_during_a_run_does_not_stop_it(tables, store):
    run_daily_settlement(tables, store, DAY1)
    run = DailyRun(tables, store, DAY2)
    run.start()
    run.ingest()
    store.commit(lambda latest: latest)  # any commit that settles nothing
    run.settle()
    run.commit()
    assert len(store.committed_run_ids()) == 2
