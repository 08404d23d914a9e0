"""Edge cases of settlement, ingest, export and restart, on small made-up tables."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsettle.operators import bankfile, feed, report, settle
from cardsettle.operators.dimensions import unmatched_transactions
from cardsettle.plans import queries as q
from cardsettle.plans.daily import DailyRun, SettlementError, export_bank_files, run_daily_settlement
from cardsettle.sources.store import SettlementStore
from cardsettle.sources.tables import load_tables

from .tables import GOLDEN, txn, write_tables

DAY1 = dt.date(2024, 1, 15)


def scenario(**changes):
    data = copy.deepcopy(GOLDEN)
    data.update(changes)
    return data


def folder_with(spark, tmp_path, **changes) -> str:
    return write_tables(spark, str(tmp_path / "tables"), **scenario(**changes))


def entries_of(spark, folder, d=DAY1):
    return sorted(
        (r.lodgement_ref, r.merchant_id, r.credit_cents, r.debit_cents) for r in q.settlement_entries_for_day(spark, folder, d).collect()
    )


def test_no_merchant_above_minimum_books_a_zero_debit(spark, tmp_path):
    folder = folder_with(spark, tmp_path, settle_params=[("DMIN", "1000.00")])
    assert entries_of(spark, folder) == [("202401150000001", None, None, 0)]


def test_refund_nets_and_null_amount_is_stamped(spark, tmp_path):
    rows = GOLDEN["card_txns"] + [
        txn(8, "2024-01-15 19:00:00", 10, 100, "2024-01-15 14:00:00", 7500, -200, 7700),
        txn(9, "2024-01-15 19:00:00", 11, 100, "2024-01-15 15:00:00", 7700, None, 7700),
    ]
    folder = folder_with(spark, tmp_path, card_txns=rows)
    credits = {e[1]: e[2] for e in entries_of(spark, folder) if e[1] is not None}
    assert credits == {1: 2300, 3: 4050}
    stamps = {r.txn_nr for r in q.stamp_transactions(spark, folder, DAY1).collect()}
    assert {1, 2, 8, 9} <= stamps


def test_only_null_amounts_are_held(spark, tmp_path):
    rows = [txn(1, "2024-01-15 18:00:00", 40, 1, "2024-01-15 09:00:00", 100, None, 100)]
    folder = folder_with(spark, tmp_path, card_txns=rows)
    held = [(r.merchant_id, r.total_cents) for r in q.held_balances(spark, folder, DAY1).collect()]
    assert held == [(4, None)]


def test_resent_number_is_ignored_and_repeats_collapse(spark, tmp_path):
    rows = GOLDEN["card_txns"] + [
        GOLDEN["card_txns"][0],
        txn(1, "2024-01-16 18:00:00", 10, 100, "2024-01-15 09:00:00", 10000, 9999, 1),
    ]
    folder = folder_with(spark, tmp_path, card_txns=rows)
    day2 = q.ingest_new_transactions(spark, folder, dt.date(2024, 1, 16)).select("txn_nr").collect()
    assert sorted(r.txn_nr for r in day2) == [6, 7]
    first = {r.txn_nr: r.amount_cents for r in q.deduplicated_feed(spark, folder).collect()}
    assert first[1] == 1500 and len(first) == 7
    resent = q.resent_conflicts(spark, folder).collect()
    assert [(r.txn_nr, r.amount_changed) for r in resent] == [(1, True)]


def test_conflicting_first_versions_fail(spark, tmp_path):
    rows = GOLDEN["card_txns"] + [txn(1, "2024-01-15 18:00:00", 10, 100, "2024-01-15 09:00:00", 10000, 1600, 8400)]
    folder = folder_with(spark, tmp_path, card_txns=rows)
    with pytest.raises(Exception, match="conflicting first versions"):
        q.deduplicated_feed(spark, folder).collect()


def test_null_transaction_number_fails(spark, tmp_path):
    rows = GOLDEN["card_txns"] + [txn(None, "2024-01-15 18:00:00", 10, 100, "2024-01-15 09:00:00", 1, 1, 0)]
    folder = folder_with(spark, tmp_path, card_txns=rows)
    with pytest.raises(Exception, match="null txn_nr"):
        q.ingest_new_transactions(spark, folder, DAY1).collect()


def test_unknown_terminal_and_merchant_are_listed(spark, tmp_path):
    folder = folder_with(spark, tmp_path, terminals=GOLDEN["terminals"] + [(50, 77)])
    rows = GOLDEN["card_txns"] + [txn(8, "2024-01-15 18:00:00", 50, 1, "2024-01-15 09:00:00", 1, 5, -4)]
    folder = write_tables(spark, str(tmp_path / "t2"), **scenario(terminals=GOLDEN["terminals"] + [(50, 77)], card_txns=rows))
    t = load_tables(spark, folder)
    out = {r.txn_nr: r.reason for r in unmatched_transactions(feed.first_versions(t.feed), t.terminals, t.merchants).collect()}
    assert out == {5: "unknown_terminal", 8: "unknown_merchant"}


@pytest.mark.parametrize("table,rows", [("terminals", GOLDEN["terminals"] + [(10, 2)]), ("merchants", GOLDEN["merchants"] + [(1, "Again", "012345", "1")])])
def test_repeated_dimension_id_fails(spark, tmp_path, table, rows):
    folder = folder_with(spark, tmp_path, **{table: rows})
    assert q.dimension_key_check(spark, folder).count() == 1
    with pytest.raises(Exception, match="repeated"):
        q.merchant_totals(spark, folder, DAY1).collect()


@pytest.mark.parametrize("params", [[], [("DMIN", "20.00"), ("DMIN", "30.00")]])
def test_minimum_must_be_exactly_one_row(spark, tmp_path, params):
    folder = folder_with(spark, tmp_path, settle_params=params)
    with pytest.raises(Exception, match="exactly one DMIN"):
        q.minimum_payout_cents(spark, folder).collect()


def test_minimum_is_parsed_as_dollars(spark, tmp_path):
    folder = folder_with(spark, tmp_path, settle_params=[("DMIN", "20.5"), ("OTHER", "x")])
    assert q.minimum_payout_cents(spark, folder).first().min_cents == 2050
    bad = write_tables(spark, str(tmp_path / "bad"), **scenario(settle_params=[("DMIN", "twenty")]))
    with pytest.raises(Exception):
        q.minimum_payout_cents(spark, bad).collect()


def test_two_organisation_rows_fail_before_commit(spark, tmp_path):
    folder = folder_with(spark, tmp_path, organisation=GOLDEN["organisation"] * 2 + [("2", "OTHER", "099002")])
    store = SettlementStore(spark, str(tmp_path / "store"))
    with pytest.raises(Exception, match="exactly one organisation"):
        run_daily_settlement(load_tables(spark, folder), store, DAY1)
    assert store.committed_run_ids() == []
    assert [r.outcome for r in store.events().orderBy("event_seq").collect()] == [None, "Fail"]


def test_missing_bank_details_fail_before_commit(spark, tmp_path):
    merchants = [(1, "Alpha Newsagency", None, "111111111")] + GOLDEN["merchants"][1:]
    folder = folder_with(spark, tmp_path, merchants=merchants)
    store = SettlementStore(spark, str(tmp_path / "store"))
    with pytest.raises(Exception, match="cannot be written"):
        run_daily_settlement(load_tables(spark, folder), store, DAY1)
    assert store.committed_run_ids() == []


def test_eleven_digit_amount_fails_rendering(spark):
    entries = spark.createDataFrame(
        [("202401150000001", 1, "012345", "111", 50, 10**10, None, 10**10, 1, "A", "F", "SMARTCARD TRANS", "00000000", DAY1)],
        "lodgement_ref string, record_type int, bsb string, account string, txn_code int, credit_cents bigint, debit_cents bigint, "
        "total_cents bigint, merchant_id bigint, title string, bank_flag string, remitter string, gst_tax string, settle_date date",
    )
    with pytest.raises(Exception, match="does not fit 10 digits"):
        bankfile.bank_file_details(entries).collect()


def test_report_prints_ten_digit_accounts_and_millions_in_full(spark):
    entries = spark.createDataFrame(
        [("202401150000001", 1, "012345", "1234567890", 50, 100_000_000, None, 100_000_000, 7, "Big", "F", "SMARTCARD TRANS", "00000000", DAY1)],
        "lodgement_ref string, record_type int, bsb string, account string, txn_code int, credit_cents bigint, debit_cents bigint, "
        "total_cents bigint, merchant_id bigint, title string, bank_flag string, remitter string, gst_tax string, settle_date date",
    )
    line = report.summary_rows(entries).first().line
    assert "012-3451234567890" in line and line.endswith(" 1000000.00") and len(line) == 86


def test_unsettled_day_exports_header_and_zero_trailer_but_no_report(spark, tmp_path):
    folder = folder_with(spark, tmp_path)
    store = SettlementStore(spark, str(tmp_path / "store"))
    run_daily_settlement(load_tables(spark, folder), store, DAY1)
    [path] = export_bank_files(store, [dt.date(2024, 3, 1)])
    lines = open(path, encoding="utf-8").read().split("\n")[:-1]
    assert lines == [
        "0                 01WBS       S/CARD BUS PAYMENTS       038759INVOIC010324",
        "7999-999            000000000000000000000000000000                  000000",
    ]
    with pytest.raises(Exception, match="exactly one debit"):
        report.summary_total(store.entries_on(dt.date(2024, 3, 1))).collect()


def test_stopped_run_is_invisible_and_the_rerun_settles_once(spark, tmp_path):
    folder = folder_with(spark, tmp_path)
    tables = load_tables(spark, folder)
    clean = SettlementStore(spark, str(tmp_path / "clean"))
    expected = sorted(tuple(r) for r in run_daily_settlement(tables, clean, DAY1).collect())
    store = SettlementStore(spark, str(tmp_path / "store"))
    stopped = DailyRun(tables, store, DAY1)
    stopped.start()
    stopped.ingest()
    stopped.settle()
    assert store.committed_run_ids() == []
    got = sorted(tuple(r) for r in run_daily_settlement(tables, store, DAY1).collect())
    assert got == expected
    assert store.read("lodgements").groupBy("txn_nr").count().filter("count > 1").count() == 0
    assert store.read("staged").count() == 5
    events = store.events().filter(F.col("run_id") == stopped.run_id).collect()
    assert sorted((e.event_seq, e.outcome, e.remarks) for e in events) == [(1, None, "started"), (2, "Fail", "abandoned")]


def test_balancing_debit_sums_credits(spark, tmp_path):
    folder = folder_with(spark, tmp_path)
    t = load_tables(spark, folder)
    credits = spark.createDataFrame([(DAY1, 5), (DAY1, 7)], "settle_date date, credit_cents bigint")
    days = spark.createDataFrame([(DAY1,), (dt.date(2024, 1, 16),)], "settle_date date")
    out = sorted((r.settle_date, r.lodgement_ref, r.debit_cents) for r in settle.balancing_debits(credits, t.organisation, days).collect())
    assert out == [(DAY1, "202401150000003", 12), (dt.date(2024, 1, 16), "202401160000001", 0)]
