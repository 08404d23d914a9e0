"""Named queries over a folder of input tables.

Each function takes a Spark session and the folder holding ``card_txns``, ``terminals``,
``merchants``, ``organisation``, ``settle_params`` and ``run_events`` as Parquet, and
returns a DataFrame. Business parameters default to the values of the standard
settlement scenario (business date 2024-02-15, a 150 basis point fee) and can be passed
as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle.operators import dimensions, feed, settle
from cardsettle.operators.replay import merchant_day_amounts, settle_period, unpaid_totals
from cardsettle.operators.replay import transaction_lodgements as _transaction_lodgements
from cardsettle.schemas import FEED_COLUMNS, SETTLEMENT_COLUMNS
from cardsettle.session import stored
from cardsettle.sources.tables import load_tables

BUSINESS_DATE = dt.date(2024, 2, 15)
RE_EXPORT_DATE = dt.date(2024, 1, 20)


def _takings(spark: SparkSession, sf_dir: str, d: dt.date):
    """What each merchant took per download day through ``d``, summed up once and stored."""
    tables = load_tables(spark, sf_dir)
    needed = feed.visible_on(tables.feed, d).select("txn_nr", "download_ts", "terminal_id", "amount_cents")
    first = feed.with_download_day(feed.first_versions(needed), feed.earliest_download_day(tables.feed))
    takings = merchant_day_amounts(dimensions.attribute_merchants(first, tables.terminals, tables.merchants))
    return tables, stored(takings, "merchant-days")


def _unpaid_totals(spark: SparkSession, sf_dir: str, d: dt.date):
    tables, takings = _takings(spark, sf_dir, d)
    return tables, unpaid_totals(takings, tables.params, tables.merchants, d)


def _numbered(spark: SparkSession, sf_dir: str, d: dt.date):
    tables, totals = _unpaid_totals(spark, sf_dir, d)
    return tables, settle.number_credits(settle.payable_merchants(totals, tables.params).withColumn("settle_date", F.lit(d)))


# --- feed and ingest -------------------------------------------------------------------


def scan_transactions(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Feed rows downloaded by ``d``, unchanged, in the fixed ten-column schema."""
    return feed.visible_on(load_tables(spark, sf_dir).feed, d)


def deduplicated_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One first version per transaction number; fails on conflicting first versions."""
    return feed.first_versions(load_tables(spark, sf_dir).feed)


def new_transactions(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Rows visible on ``d`` whose number was not staged before, repeats kept."""
    return feed.new_transactions(load_tables(spark, sf_dir).feed, d)


def ingest_new_transactions(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Stage what earlier days downloaded, then append what is new on ``d``; returns the appended rows."""
    from cardsettle.plans.daily import stage_new

    tables, store = load_tables(spark, sf_dir), _fresh_store(spark, "ingest")
    stage_new(tables, store, d - dt.timedelta(days=1))
    return stage_new(tables, store, d).withColumn("lodgement_ref", F.lit(None).cast("string"))


def stage_transactions(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Append the new rows of ``d`` to the staged table; returns all of it, with the stamps of earlier days."""
    from cardsettle.plans.daily import stage_new, staged_with_references

    tables, store = _store_settled_before(spark, sf_dir, d, "stage")
    stage_new(tables, store, d)
    return staged_with_references(store)


def unsettled_transactions(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Staged transactions with no lodgement reference when ``d`` is settled."""
    return settle_period(load_tables(spark, sf_dir), through=d).unsettled_on(d)


def resent_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Later versions of transaction numbers and whether they changed the amount."""
    return feed.resent_conflicts(load_tables(spark, sf_dir).feed)


def feed_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data-quality counts of the feed per download day."""
    t = load_tables(spark, sf_dir)
    return feed.feed_validation_report(t.feed, t.terminals)


# --- dimensions ------------------------------------------------------------------------


def attribute_merchants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First versions with the merchant owning their terminal."""
    t = load_tables(spark, sf_dir)
    return dimensions.attribute_merchants(feed.first_versions(t.feed), t.terminals, t.merchants)


def unmatched_transactions(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """First versions downloaded by ``d`` that no merchant owns, with the reason."""
    t = load_tables(spark, sf_dir)
    first = feed.first_versions_with_day(t.feed).filter(F.col("download_day") <= F.lit(d)).select(*FEED_COLUMNS)
    return dimensions.unmatched_transactions(first, t.terminals, t.merchants)


def dimension_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated terminal or merchant ids; any row blocks settlement."""
    t = load_tables(spark, sf_dir)
    return dimensions.dimension_key_check(t.terminals, t.merchants)


def merchants_missing_bank_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merchants whose bank details cannot be written to the bank file."""
    t = load_tables(spark, sf_dir)
    return dimensions.merchants_missing_bank_details(t.merchants, t.terminals)


def title_truncations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merchants whose name is cut to the 32-character account title."""
    return dimensions.title_truncations(load_tables(spark, sf_dir).merchants)


# --- one settlement day ----------------------------------------------------------------


def minimum_payout_cents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The minimum payout as integer cents."""
    return settle.minimum_payout_cents(load_tables(spark, sf_dir).params)


def merchant_totals(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Unpaid total per merchant on ``d``."""
    return _unpaid_totals(spark, sf_dir, d)[1]


def payable_merchants(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Merchants paid on ``d``: total strictly above the minimum."""
    tables, totals = _unpaid_totals(spark, sf_dir, d)
    return settle.payable_merchants(totals, tables.params)


def held_balances(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Merchants whose unpaid total carries forward from ``d``."""
    tables, totals = _unpaid_totals(spark, sf_dir, d)
    return settle.held_balances(totals, tables.params)


def merchant_payout_forecast(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Per merchant, the balance held after ``d`` and the day its next payment is expected."""
    from cardsettle.operators.forecast import payout_forecast

    tables = load_tables(spark, sf_dir)
    return payout_forecast(settle_period(tables, through=d), tables.merchants, tables.params, d)


def working_account_forecast(spark: SparkSession, sf_dir: str, d: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    """What the operator's account needs for the settlement of each of the 31 days after ``d``."""
    from cardsettle.operators.forecast import debit_forecast
    from cardsettle.operators.replay import carry_forward, payments_of

    tables, takings = _takings(spark, sf_dir, d)
    return debit_forecast(payments_of(carry_forward(takings, settle.minimum_payout_cents(tables.params))), d)


def assign_lodgement_refs(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """The day's paid merchants with their lodgement references."""
    _, numbered = _numbered(spark, sf_dir, d)
    return numbered.select("merchant_id", "title", "bsb", "account", "total_cents", "lodgement_ref")


def credit_entries(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """The day's credit entries."""
    _, numbered = _numbered(spark, sf_dir, d)
    return settle.credit_entries(numbered)


def balancing_debit(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """The day's single debit against the operator's account."""
    tables, numbered = _numbered(spark, sf_dir, d)
    days = spark.range(1).select(F.lit(d).alias("settle_date"))
    return settle.balancing_debits(settle.credit_entries(numbered), tables.organisation, days)


def stamp_transactions(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Settle ``d``, which commits credits and stamps together; returns ``txn_nr → lodgement_ref`` of that day."""
    from cardsettle.plans.daily import run_daily_settlement

    tables, store = _store_settled_before(spark, sf_dir, d, "stamp")
    run_daily_settlement(tables, store, d)
    return store.read("lodgements").filter(F.col("settle_date") == F.lit(d)).select("txn_nr", "lodgement_ref")


def settlement_entries_for_day(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Credits and debit of ``d`` computed from the state the earlier days left."""
    tables, numbered = _numbered(spark, sf_dir, d)
    credits = settle.credit_entries(numbered)
    days = spark.range(1).select(F.lit(d).alias("settle_date"))
    return credits.unionByName(settle.balancing_debits(credits, tables.organisation, days)).select(*SETTLEMENT_COLUMNS)


# --- the whole period ------------------------------------------------------------------


def settlement_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credits that settling every day would make, per merchant and day."""
    period = settle_period(load_tables(spark, sf_dir))
    return period.payments.select("merchant_id", "settle_date", "credit_cents")


def transaction_lodgements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every first version with the reference that paid it, after settling every day."""
    return _transaction_lodgements(settle_period(load_tables(spark, sf_dir)))


def settlements_on_date(spark: SparkSession, sf_dir: str, d: dt.date = RE_EXPORT_DATE) -> DataFrame:
    """Entries of one settle date."""
    return settle.settlements_on_date(settlement_entries_for_day(spark, sf_dir, d), d)


def terminal_ownership_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each terminal earned in every payment, paid to its owner on the day of use."""
    from cardsettle.operators.ownership import settle_by_owner
    from cardsettle.schemas import OWNERS_SCHEMA
    from cardsettle.sources.tables import read_with_schema

    t = load_tables(spark, sf_dir)
    owners = read_with_schema(spark, f"{sf_dir.rstrip('/')}/terminal_owners.parquet", OWNERS_SCHEMA)
    return settle_by_owner(feed.first_versions_with_day(t.feed), owners, t.merchants, t.params)


def settlement_true_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each merchant is owed or must repay after owners and amounts were corrected."""
    from cardsettle.operators.trueup import true_up
    from cardsettle.schemas import OWNERS_SCHEMA
    from cardsettle.sources.tables import read_with_schema

    t = load_tables(spark, sf_dir)
    owners = read_with_schema(spark, f"{sf_dir.rstrip('/')}/terminal_owners.parquet", OWNERS_SCHEMA)
    return true_up(settle_period(t), t.feed, owners, t.merchants)


def minimum_payout_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payments, money held back and waiting time of the period under seven minimum payouts."""
    from cardsettle.operators.trueup import minimum_comparison

    t = load_tables(spark, sf_dir)
    first = feed.first_versions_with_day(t.feed.select("txn_nr", "download_ts", "terminal_id", "amount_cents"))
    takings = merchant_day_amounts(dimensions.attribute_merchants(first, t.terminals, t.merchants))
    return minimum_comparison(stored(takings, "merchant-days"))


# --- persistent jobs over a fresh store --------------------------------------------------


def _fresh_store(spark: SparkSession, label: str):
    from cardsettle.session import work_dir
    from cardsettle.sources.store import SettlementStore

    return SettlementStore(spark, work_dir(spark, label))


def backfill_settlements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Settle every day of the period in one job, persisting entries, stamps, run events and
    one bank file per day; returns the stored entries."""
    from cardsettle.plans.backfill import run_backfill

    return run_backfill(load_tables(spark, sf_dir), _fresh_store(spark, "backfill"))


def catch_up_settlement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Settle only on the days with a successful run in ``run_events``, each catching up what was
    downloaded since the one before; returns the stored entries."""
    from cardsettle.plans.backfill import run_backfill

    tables = load_tables(spark, sf_dir)
    days = tables.run_events.filter(F.col("outcome") == "Success").select("business_date").distinct().collect()
    return run_backfill(tables, _fresh_store(spark, "catch-up"), run_days=[r.business_date for r in days])


def _store_settled_before(spark: SparkSession, sf_dir: str, d: dt.date, label: str):
    from cardsettle.plans.backfill import run_backfill

    tables = load_tables(spark, sf_dir)
    store = _fresh_store(spark, label)
    run_backfill(tables, store, through=d - dt.timedelta(days=1), export=False)
    return tables, store


def daily_settlement(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Run the daily job for ``d`` on the state every earlier day left; returns its entries."""
    from cardsettle.plans.daily import run_daily_settlement

    tables, store = _store_settled_before(spark, sf_dir, d, "daily")
    return run_daily_settlement(tables, store, d)


def daily_settlement_rerun(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Call the daily job twice for ``d``: the second call settles nothing and rewrites the
    same bank file; returns the entries stored for ``d`` afterwards."""
    from cardsettle.plans.daily import run_daily_settlement

    tables, store = _store_settled_before(spark, sf_dir, d, "rerun")
    run_daily_settlement(tables, store, d)
    return run_daily_settlement(tables, store, d)


def resume_failed_run(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """A run for ``d`` stops after writing its staged rows, entries and stamps but before
    committing; the next run closes it as failed and settles ``d`` exactly once."""
    from cardsettle.plans.daily import DailyRun, run_daily_settlement

    tables, store = _store_settled_before(spark, sf_dir, d, "resume")
    stopped = DailyRun(tables, store, d)
    stopped.start()
    stopped.ingest()
    stopped.settle()
    return run_daily_settlement(tables, store, d)


def simultaneous_daily_runs(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Start the daily job for ``d`` twice at the same moment; returns the entries of the one run
    that settles the day."""
    from cardsettle.plans.daily import run_simultaneously

    tables, store = _store_settled_before(spark, sf_dir, d, "simultaneous")
    return run_simultaneously(tables, store, d)


def compact_stored_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Settle the whole period, merge the stored files, and count what readers see of each day."""
    from cardsettle.plans.backfill import run_backfill
    from cardsettle.plans.compact import compact, rows_by_day

    store = _fresh_store(spark, "compact")
    run_backfill(load_tables(spark, sf_dir), store, export=False)
    compact(store)
    return rows_by_day(store)


def _day_entries(spark: SparkSession, sf_dir: str, d: dt.date) -> DataFrame:
    return settlement_entries_for_day(spark, sf_dir, d)


def bank_file_details(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """The 119-character bank file record of each entry of ``d``."""
    from cardsettle.operators.bankfile import bank_file_details as details

    return details(_day_entries(spark, sf_dir, d))


def bank_file_trailer(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Control totals and trailer line of the bank file of ``d``."""
    from cardsettle.operators.bankfile import bank_file_trailer as trailer

    return trailer(_day_entries(spark, sf_dir, d))


def bank_file(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE, file_seq: int = 1) -> DataFrame:
    """Settle ``d`` with the daily job, which writes ``SETTLE_DS_ddMMyyyy.dat``; returns the
    file's lines as ``line_no, line``."""
    from cardsettle.operators.bankfile import bank_files_by_day
    from cardsettle.plans.daily import run_daily_settlement

    tables, store = _store_settled_before(spark, sf_dir, d, "bankfile")
    entries = run_daily_settlement(tables, store, d, file_seq=file_seq)
    days = spark.range(1).select(F.lit(d).alias("settle_date"))
    return bank_files_by_day(entries, days, file_seq).select("line_no", "line")


def bank_files_by_day(spark: SparkSession, sf_dir: str, file_seq: int = 1) -> DataFrame:
    """Settle the whole period and export one bank file per day; returns every day's lines as written."""
    from cardsettle.plans.backfill import run_backfill
    from cardsettle.sources.bankfiles import read_bank_files

    store = _fresh_store(spark, "bankfiles")
    run_backfill(load_tables(spark, sf_dir), store, file_seq=file_seq)
    return read_bank_files(spark, store.bank_file_dir()).select("settle_date", "line_no", "line")


def bank_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Settle the whole period, and post the money of its bank files to the accounts they name."""
    from cardsettle.operators.postings import post
    from cardsettle.plans.backfill import run_backfill
    from cardsettle.sources.bankfiles import read_bank_files

    store = _fresh_store(spark, "postings")
    run_backfill(load_tables(spark, sf_dir), store)
    return post(read_bank_files(spark, store.bank_file_dir()))


def re_export_bank_file(
    spark: SparkSession, sf_dir: str, d: dt.date = RE_EXPORT_DATE, settled_through: dt.date = BUSINESS_DATE, file_seq: int = 1
) -> DataFrame:
    """Export the bank file of an earlier settled day again, settling nothing."""
    from cardsettle.operators.bankfile import bank_files_by_day as lines_by_day
    from cardsettle.plans.backfill import run_backfill
    from cardsettle.plans.daily import export_bank_files

    tables = load_tables(spark, sf_dir)
    store = _fresh_store(spark, "reexport")
    run_backfill(tables, store, through=settled_through, export=False)
    export_bank_files(store, [d], file_seq)
    days = spark.range(1).select(F.lit(d).alias("settle_date"))
    return lines_by_day(store.entries_on(d), days, file_seq).select("line_no", "line")


def summary_rows(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """One summary report line per entry of ``d``."""
    from cardsettle.operators.report import summary_rows as rows

    return rows(_day_entries(spark, sf_dir, d))


def summary_total(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """The balance line of the summary report of ``d``."""
    from cardsettle.operators.report import summary_total as total

    return total(_day_entries(spark, sf_dir, d))


def banking_summary(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Settle through ``d`` and write the day's summary report ``SETTLE_DSREP_ddMMyyyy.rpt``;
    returns its lines."""
    from cardsettle.plans.backfill import run_backfill
    from cardsettle.plans.daily import write_banking_summary

    tables = load_tables(spark, sf_dir)
    store = _fresh_store(spark, "summary")
    run_backfill(tables, store, through=d, export=False)
    return write_banking_summary(store, d)


# --- run ledger --------------------------------------------------------------------------


def run_guard(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """Whether ``d`` is already settled according to the run ledger."""
    from cardsettle.operators import ledger

    return ledger.run_guard(load_tables(spark, sf_dir).run_events, d)


def run_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outcome, remarks and times of each run in the ledger."""
    from cardsettle.operators import ledger

    return ledger.run_status(load_tables(spark, sf_dir).run_events)


def run_history_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs tried, failed and settled per business date."""
    from cardsettle.operators import ledger

    return ledger.run_history_daily(load_tables(spark, sf_dir).run_events)


def export_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs that committed and then failed, so their bank file needs re-export."""
    from cardsettle.operators import ledger

    return ledger.export_failures(load_tables(spark, sf_dir).run_events)


def settlement_calendar_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Business dates with no successful run."""
    from cardsettle.operators import ledger

    return ledger.settlement_calendar_gaps(load_tables(spark, sf_dir).run_events)


# --- audits over the settled period --------------------------------------------------------

RATE_BPS = 150
BALANCE_AS_OF = dt.datetime(2024, 2, 15, 0, 0, 0)
IDLE_MONTH = dt.date(2024, 2, 1)


# --- fees and statements -----------------------------------------------------------------


def _attributed(spark: SparkSession, sf_dir: str):
    t = load_tables(spark, sf_dir)
    return t, dimensions.attribute_merchants(feed.first_versions(t.feed), t.terminals, t.merchants)


def monthly_fees(spark: SparkSession, sf_dir: str, rate_bps: int = RATE_BPS) -> DataFrame:
    """Each merchant's monthly turnover and its percentage fee."""
    from cardsettle.operators.fees import monthly_fees as fees

    _, attributed = _attributed(spark, sf_dir)
    return fees(attributed, rate_bps)


def fee_debits(spark: SparkSession, sf_dir: str, rate_bps: int = RATE_BPS) -> DataFrame:
    """Direct debits of positive fees and one operator credit per month."""
    from cardsettle.operators.fees import fee_debits as debits
    from cardsettle.operators.fees import monthly_fees as fees

    t, attributed = _attributed(spark, sf_dir)
    return debits(fees(attributed, rate_bps), t.merchants, t.organisation)


def monthly_fee_billing(spark: SparkSession, sf_dir: str, rate_bps: int = RATE_BPS) -> DataFrame:
    """Run the monthly billing job into a fresh folder; returns the booked entries."""
    from cardsettle.plans.fees import run_monthly_fee_billing
    from cardsettle.session import work_dir

    return run_monthly_fee_billing(load_tables(spark, sf_dir), work_dir(spark, "fees"), rate_bps)


def merchant_statement(spark: SparkSession, sf_dir: str, rate_bps: int = RATE_BPS) -> DataFrame:
    """Deposits banked and fees charged per merchant and month."""
    from cardsettle.operators.fees import merchant_statement as statement
    from cardsettle.operators.fees import monthly_fees as fees

    p = settle_period(load_tables(spark, sf_dir))
    return statement(p.payments, fees(p.attributed, rate_bps))


# --- card screening ----------------------------------------------------------------------


def _first(spark: SparkSession, sf_dir: str):
    t = load_tables(spark, sf_dir)
    return t, feed.first_versions(t.feed)


def fraud_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions whose balance columns do not add up, in the row or against the card's
    previous transaction."""
    from cardsettle.operators.fraud import fraud_report as report

    return report(_first(spark, sf_dir)[1])


def fraud_report_changes(spark: SparkSession, sf_dir: str, d: dt.date = BUSINESS_DATE) -> DataFrame:
    """What the transactions staged on ``d`` change in the fraud report: findings that appear
    (1) or that a late row settles (-1). Earlier days are only known by their stored balances."""
    from cardsettle.plans.daily import stage_new
    from cardsettle.plans.screening import screen_new_rows

    tables, store = _store_settled_before(spark, sf_dir, d, "screening")
    screen_new_rows(store)
    stage_new(tables, store, d)
    return screen_new_rows(store)


def fraud_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions with tampered balances, grouped into cases that share cards or terminals."""
    from cardsettle.operators.fraud import fraud_cases as cases

    return cases(_first(spark, sf_dir)[1])


def card_float_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Money on all cards at the end of each day: what the operator owes to cardholders."""
    from cardsettle.operators.fraud import card_float_daily as float_by_day

    return float_by_day(_first(spark, sf_dir)[1])


def inferred_topups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Money loaded onto cards outside the feed, per card and month."""
    from cardsettle.operators.fraud import inferred_topups as topups

    return topups(_first(spark, sf_dir)[1])


def double_taps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Possible double charges within a minute."""
    from cardsettle.operators.fraud import double_taps as taps

    return taps(_first(spark, sf_dir)[1])


def card_dispute_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payments that cardholders are likely to dispute, with the evidence for each."""
    from cardsettle.operators.disputes import dispute_candidates

    return dispute_candidates(stored(_first(spark, sf_dir)[1], "first-versions"))


def card_balance_as_of(spark: SparkSession, sf_dir: str, at: dt.datetime = BALANCE_AS_OF) -> DataFrame:
    """Each card's last known balance before ``at``."""
    from cardsettle.operators.fraud import card_balance_as_of as balance

    return balance(_first(spark, sf_dir)[1], at)


def txn_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A review score for every transaction from card and terminal behaviour."""
    from cardsettle.operators.fraud import anomaly_scores

    t, first = _first(spark, sf_dir)
    return anomaly_scores(first, t.terminals)


# --- activity ----------------------------------------------------------------------------


# --- approximate and sampled views ---------------------------------------------------------


# --- streaming ----------------------------------------------------------------------------


def _streamed(spark: SparkSession, sf_dir: str, *derived: str):
    from cardsettle.session import work_dir
    from cardsettle.streaming.ingest import FeedStream

    t = load_tables(spark, sf_dir)
    stream = FeedStream(spark, work_dir(spark, "stream"), derived)
    # A stream takes a single file only as a pattern; this one matches no other name.
    return stream.run_available(f"{sf_dir.rstrip('/')}/card_txns.{{parquet}}", t.terminals, t.merchants)


def stream_stage_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the feed as a stream, each number once; returns the staged table."""
    return _streamed(spark, sf_dir).staged()


def stream_hourly_terminal_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-terminal counts in one-hour windows of use time, updated as rows stream in."""
    return _streamed(spark, sf_dir, "hourly").hourly_terminal_counts()


def stream_merchant_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running turnover per merchant, updated as rows stream in."""
    return _streamed(spark, sf_dir, "turnover").merchant_turnover()


def stream_card_velocity_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cards with six or more payments within ten minutes, updated as rows stream in."""
    return _streamed(spark, sf_dir, "velocity").velocity_alerts()


def stream_balance_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payments whose new balance is not old minus amount, alerted as rows stream in."""
    return _streamed(spark, sf_dir, "breaks").balance_breaks()
