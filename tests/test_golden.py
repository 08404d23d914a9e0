"""The two-day golden scenario: exact entries, bank file and summary report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsettle.operators.replay import settle_period
from cardsettle.plans.daily import run_daily_settlement, write_banking_summary
from cardsettle.sources.store import SettlementStore
from cardsettle.sources.tables import load_tables

from .tables import GOLDEN, write_tables

DAY1, DAY2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)

BANK_FILE_DAY1 = [
    "0                 01WBS       S/CARD BUS PAYMENTS       038759INVOIC150124",
    "1012-345111111111 500000002500Alpha Newsagency                F   202401150000001032-797 001006SMARTCARD TRANS 00000000",
    "1083-004333333333 500000004050Gamma University Canteen and CofF   202401150000002032-797 001006SMARTCARD TRANS 00000000",
    "1099-001000000001 120000006550SETTLEMENT CENTRE               N   202401150000003032-797 001006SMARTCARD TRANS 00000000",
    "7999-999            000000000000000065500000006550                  000003",
]

REPORT_DAY1 = [
    "                                   SMARTCARD SETTLEMENT SYSTEM",
    "                                      DAILY DESKBANK SUMMARY",
    "Date 15-JAN-2024                                                               Page 1",
    " ",
    "Merchant ID  Merchant Name                      Account Number      Debit     Credit",
    "---------- ----------------------------------  ----------------- ----------   ---------",
    "1           Alpha Newsagency                   012-345111111111                  25.00",
    "3           Gamma University Canteen and Cof   083-004333333333                  40.50",
    "            SETTLEMENT CENTRE                  099-001000000001       65.50" + " " * 11,
    "                                                             ---------------------------",
    "BALANCE TOTAL                                                         65.50      65.50",
    " ",
    " ",
    "Deskbank file Name : <SETTLE_DS_15012024.dat> ",
    "Dispatch Date      : 15 JAN 2024",
    "                                    ***** End of Report *****",
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("golden")), **GOLDEN)
    tables = load_tables(spark, folder)
    store = SettlementStore(spark, str(tmp_path_factory.mktemp("store")))
    day1 = [r.asDict() for r in run_daily_settlement(tables, store, DAY1).orderBy("lodgement_ref").collect()]
    day2 = [r.asDict() for r in run_daily_settlement(tables, store, DAY2).orderBy("lodgement_ref").collect()]
    return tables, store, day1, day2


def test_day_one_entries(golden):
    _, _, day1, _ = golden
    assert [(e["lodgement_ref"], e["merchant_id"], e["credit_cents"], e["debit_cents"]) for e in day1] == [
        ("202401150000001", 1, 2500, None),
        ("202401150000002", 3, 4050, None),
        ("202401150000003", None, None, 6550),
    ]
    assert day1[1]["title"] == "Gamma University Canteen and Cof"
    assert {e["txn_code"] for e in day1} == {50, 12}


def test_day_two_pays_the_carried_balance(golden):
    _, store, _, day2 = golden
    assert [(e["lodgement_ref"], e["merchant_id"], e["credit_cents"], e["debit_cents"]) for e in day2] == [
        ("202401160000001", 2, 2001, None),
        ("202401160000002", None, None, 2001),
    ]
    stamps = {r.txn_nr: r.lodgement_ref for r in store.read("lodgements").collect()}
    assert stamps == {1: "202401150000001", 2: "202401150000001", 4: "202401150000002", 3: "202401160000001", 6: "202401160000001"}


def test_bank_file_text(golden):
    _, store, _, _ = golden
    with open(f"{store.bank_file_dir()}/SETTLE_DS_15012024.dat", encoding="utf-8") as f:
        assert f.read().split("\n")[:-1] == BANK_FILE_DAY1


def test_summary_report_text(golden):
    _, store, _, _ = golden
    lines = [r.line for r in write_banking_summary(store, DAY1).orderBy("line_no").collect()]
    assert lines == REPORT_DAY1
    with open(f"{store.report_dir()}/SETTLE_DSREP_15012024.rpt", encoding="utf-8") as f:
        assert f.read().split("\n")[:-1] == REPORT_DAY1


def test_conservation_after_day_two(golden):
    tables, store, _, _ = golden
    staged = store.read("staged").agg(F.sum("amount_cents")).first()[0]
    settled = store.read("settlements").agg(F.sum("credit_cents")).first()[0]
    assert (staged, settled) == (9551, 8551)
    period = settle_period(tables)
    assert sorted((r.merchant_id, str(r.settle_date), r.credit_cents) for r in period.payments.collect()) == [
        (1, "2024-01-15", 2500),
        (2, "2024-01-16", 2001),
        (3, "2024-01-15", 4050),
    ]


def test_rerun_changes_nothing_and_rewrites_the_same_file(golden):
    tables, store, day1, _ = golden
    path = f"{store.bank_file_dir()}/SETTLE_DS_15012024.dat"
    before = open(path, encoding="utf-8").read()
    n_events = store.events().count()
    again = [r.asDict() for r in run_daily_settlement(tables, store, DAY1).orderBy("lodgement_ref").collect()]
    assert again == day1
    assert store.events().count() == n_events
    assert open(path, encoding="utf-8").read() == before
