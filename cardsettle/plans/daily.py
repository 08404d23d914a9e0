"""The daily settlement job and the bank-file export.

A run for business date ``d`` goes through these steps, each writing to the append-only
store (see ``cardsettle.sources.store``):

1. guard: if a run already succeeded for ``d`` or later, nothing is settled again and
   only the bank file for ``d`` is rewritten;
2. start: the run takes an id of its own and notes the commit that it builds on;
3. ingest: the feed's files that no run has finished yet are read, and the first versions
   visible on ``d`` whose numbers are not staged yet are written as this run's staged rows;
4. settle: these and the rows that the last run left unpaid are attributed and totalled per
   merchant, merchants above the minimum are credited, the operator is debited, and each paid
   transaction is stamped with its credit's reference; entries, stamps and the rows that are
   still unpaid are written for this run;
5. commit: the written rows are checked to balance and become visible with the ``Success``
   event, unless another run was committed meanwhile;
6. export: the bank file for ``d`` is written from committed entries.

A failure in steps 3-5 logs ``Fail`` with the step's name and leaves nothing behind. So does
a run that another has overtaken; whichever of two runs commits first settles the day. A
failure in step 6 logs ``Fail`` after the success, and a rerun only re-exports.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle.functions.checks import fail_if
from cardsettle.functions.text import valid_bsb
from cardsettle.operators import bankfile, ledger, settle
from cardsettle.operators.dimensions import attribute_merchants, dimension_key_check
from cardsettle.operators.feed import ingest_batch
from cardsettle.operators.replay import unpaid_totals
from cardsettle.operators.report import banking_summary
from cardsettle.schemas import FEED_COLUMNS, SETTLEMENT_COLUMNS
from cardsettle.sources.feedfiles import finished_files, unread
from cardsettle.sources.store import FAIL, SUCCESS, Overtaken, SettlementStore, Snapshot, day_column
from cardsettle.sources.tables import Tables
from cardsettle.sources.textfiles import write_day_files


class SettlementError(RuntimeError):
    """A run was refused before anything was committed."""


def is_settled(store: SettlementStore, d: dt.date) -> bool:
    return bool(ledger.run_guard(store.events(), d).first().already_settled)


def export_bank_files(store: SettlementStore, days: list[dt.date] | DataFrame, file_seq: int = 1, out_dir: str | None = None) -> list[str]:
    """Write the bank file of each given day from its committed entries; returns the paths."""
    spark = store.spark
    if not isinstance(days, DataFrame):
        days = spark.createDataFrame([(d,) for d in days], "settle_date date")
    entries = store.read("settlements").join(days.select("settle_date"), "settle_date", "left_semi")
    lines = bankfile.bank_files_by_day(entries, days, file_seq)
    prefix = bankfile.FILE_PREFIX
    return write_day_files(lines, out_dir or store.bank_file_dir(), lambda day: f"{prefix}_DS_{day.strftime('%d%m%Y')}.dat")


def write_banking_summary(store: SettlementStore, d: dt.date, dispatch_date: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the summary report of a settled day and return its lines."""
    lines = banking_summary(store.entries_on(d), d, dispatch_date)
    prefix = bankfile.FILE_PREFIX
    write_day_files(lines.withColumn("settle_date", F.lit(d)), out_dir or store.report_dir(), lambda day: f"{prefix}_DSREP_{day.strftime('%d%m%Y')}.rpt")
    return lines


def bank_details_checked(entries: DataFrame) -> DataFrame:
    """Refuse entries the bank file could not carry, before anything is committed."""
    bad = (
        ~valid_bsb(F.col("bsb"))
        | F.col("account").isNull()
        | (F.char_length("account") == 0)
        | (F.char_length("account") > 10)
        | F.col("total_cents").isNull()
        | (F.col("total_cents") < 0)
        | (F.col("total_cents") > F.lit(9_999_999_999))
    )
    return fail_if(entries, bad, F.concat(F.lit("entry cannot be written to the bank file: "), F.col("lodgement_ref")))


def balanced_days(entries: DataFrame, stamps: DataFrame) -> DataFrame:
    """The settle dates with one debit that equals both the credits and the transactions stamped with them."""
    sums = stamps.groupBy("lodgement_ref").agg(F.sum("amount_cents").alias("stamped"))
    paid = F.col("credit_cents").isNotNull()
    days = entries.join(sums, "lodgement_ref", "left").groupBy("settle_date").agg(
        F.count("debit_cents").alias("n_debits"), F.sum("debit_cents").alias("debit"),
        F.coalesce(F.sum("credit_cents"), F.lit(0)).alias("credits"),
        F.count(F.when(paid & ~F.col("credit_cents").eqNullSafe(F.col("stamped")), 1)).alias("n_wrong"),
    )
    return days.filter("n_debits = 1 and debit = credits and n_wrong = 0").select("settle_date")


def staged_takings(attributed: DataFrame, *keys: str) -> DataFrame:
    """``merchant_id, day_cents, n_txns``: what newly staged transactions add to each merchant's balance."""
    return attributed.groupBy("merchant_id", *keys).agg(F.sum("amount_cents").alias("day_cents"), F.count("*").alias("n_txns"))


#: The tables that ingest adds a folder to, and those of a whole run. ``carried`` has only the last run's.
STAGED = ["staged", "seen", "feed_files", "merchant_days"]
ADDED = [*STAGED, "settlements", "lodgements", "successes"]


@dataclass
class DailyRun:
    """One run of the daily settlement for ``business_date``; call the steps in order or use
    :func:`run_daily_settlement`."""

    tables: Tables
    store: SettlementStore
    business_date: dt.date
    run_id: int | None = None
    base: Snapshot | None = None  # the commit that this run builds on
    folder: str | None = None
    step: str = "start"
    committed: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def _write(self, df: DataFrame, table: str) -> DataFrame:
        rows = df.withColumn(day_column(table), F.lit(self.business_date)).withColumn("run_id", F.lit(self.run_id))
        return self.store.write(rows, table, self.folder)

    def start(self) -> None:
        self.base = self.store.snapshot()
        self.run_id = self.store.claim_runs()
        self.folder = self.store.new_folder(self.run_id)
        self.store.log_events(self.store.event(self.run_id, self.business_date, 1, None, "started"))

    def ingest(self) -> DataFrame:
        self.step = "ingest"
        d, t = self.business_date, self.tables
        dupes = dimension_key_check(t.terminals, t.merchants).limit(1).collect()
        if dupes:
            raise SettlementError(f"repeated {dupes[0].table_name} id {dupes[0].id}")
        feed = unread(t.feed, self.store.read("feed_files", self.base))
        finished, blocks = finished_files(feed, d)
        self._write(finished, "feed_files")
        seen = self.store.seen.read(self.base.tables.get("seen", []), blocks)
        staged = self._write(ingest_batch(feed, seen, d), "staged")
        self.store.seen.add(staged, self.folder)
        self._write(staged_takings(attribute_merchants(staged, t.terminals, t.merchants)), "merchant_days")
        return staged

    def _open_rows(self) -> DataFrame:
        """What this run can pay: the rows carried from the last run and the newly staged ones."""
        staged = self.store.read_folder("staged", self.folder)
        return self.store.carried_rows(self.base).unionByName(staged.select(*FEED_COLUMNS))

    def settle(self) -> DataFrame:
        self.step = "settle"
        d, t = self.business_date, self.tables
        unpaid = attribute_merchants(self._open_rows(), t.terminals, t.merchants)
        payable = settle.payable_merchants(settle.merchant_totals(unpaid), t.params)
        credits = settle.credit_entries(settle.number_credits(payable.withColumn("settle_date", F.lit(d))))
        days = self.spark.range(1).select(F.lit(d).alias("settle_date"))
        entries = credits.unionByName(settle.balancing_debits(credits, t.organisation, days)).select(*SETTLEMENT_COLUMNS)
        written = self._write(bank_details_checked(entries), "settlements")
        stamps = self._write(settle.stamp_transactions(unpaid, written, "amount_cents"), "lodgements")
        self._write(self._open_rows().join(stamps.select("txn_nr"), "txn_nr", "left_anti"), "carried")
        return written

    def _commit(self, tables: list[str]) -> None:
        def on_top(latest: Snapshot) -> Snapshot:
            if latest.last_run != self.base.last_run:
                raise Overtaken(f"run {latest.last_run} was committed while run {self.run_id} was under way")
            return latest.plus(self.folder, tables, self.run_id)

        self.store.commit(on_top)
        self.committed = True

    def leave_unpaid(self) -> None:
        """Commit the staged rows alone. They wait, with what the last run left, for the next settlement."""
        self.step = "stage"
        self._write(self._open_rows(), "carried")
        self._commit(STAGED)

    def commit(self) -> None:
        self.step = "commit"
        entries = self.store.read_folder("settlements", self.folder)
        if balanced_days(entries, self.store.read_folder("lodgements", self.folder)).count() != 1:
            raise SettlementError(f"run {self.run_id} does not balance")
        self._write(self.store.event(self.run_id, self.business_date, 2, SUCCESS, "Completed"), "successes")
        self._commit(ADDED)
        # Runs of this day that are still open stopped, or will find themselves overtaken.
        for row in ledger.open_runs(self.store.events(), self.business_date).collect():
            self.store.log_failure(row.run_id, self.business_date, "abandoned")

    def export(self, file_seq: int = 1, out_dir: str | None = None) -> list[str]:
        self.step = "export"
        return export_bank_files(self.store, [self.business_date], file_seq, out_dir)

    def fail(self) -> None:
        """Log the failure and remove what nobody will see."""
        if self.committed:
            self.store.log_events(self.store.event(self.run_id, self.business_date, 3, FAIL, self.step))
        else:
            self.store.log_failure(self.run_id, self.business_date, self.step)
            self.store.discard(self.folder)


def run_daily_settlement(
    tables: Tables, store: SettlementStore, d: dt.date, file_seq: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Settle ``d`` (or, when it is already settled, only rewrite its bank file) and return
    the committed entries of ``d``."""
    if is_settled(store, d):
        export_bank_files(store, [d], file_seq, out_dir)
        return store.entries_on(d)
    run = DailyRun(tables, store, d)
    run.start()
    finish(run, file_seq, out_dir)
    return store.entries_on(d)


def stage_new(tables: Tables, store: SettlementStore, d: dt.date) -> DataFrame:
    """Stage what is new on ``d`` without settling it, and return these rows; a second call adds nothing."""
    run = DailyRun(tables, store, d)
    run.start()
    try:
        staged = run.ingest()
        run.leave_unpaid()
    except Exception:
        run.fail()
        raise
    return staged.select(*FEED_COLUMNS)


def staged_with_references(store: SettlementStore) -> DataFrame:
    """All staged transactions with the ``lodgement_ref`` of the entry that paid them, null while unpaid."""
    return store.read("staged").select(*FEED_COLUMNS).join(store.read("lodgements").select("txn_nr", "lodgement_ref"), "txn_nr", "left")


def unpaid_on(tables: Tables, store: SettlementStore, d: dt.date) -> DataFrame:
    """Each merchant's unpaid total when ``d`` is settled, from the stored takings; no transaction is read.

    Takings belong to the merchant that owned the terminal when they were staged.
    """
    takings = store.read("merchant_days").withColumnRenamed("business_date", "download_day")
    return unpaid_totals(takings, tables.params, tables.merchants, d)


def finish(run: DailyRun, file_seq: int = 1, out_dir: str | None = None) -> None:
    """Take a started run through its other steps; whatever stops it is logged and raised again."""
    try:
        run.ingest()
        run.settle()
        run.commit()
        run.export(file_seq, out_dir)
    except Exception:
        run.fail()
        raise


def run_simultaneously(tables: Tables, store: SettlementStore, d: dt.date, runs: int = 2) -> DataFrame:
    """Start several runs for ``d`` at once, as schedulers do by mistake; returns the entries of the one that settles it."""
    if is_settled(store, d):
        return store.entries_on(d)
    started = [DailyRun(tables, store, d) for _ in range(runs)]
    for run in started:
        run.start()
    with ThreadPoolExecutor(runs) as pool:
        ends = [end.exception() for end in [pool.submit(finish, run) for run in started]]
    failed = [error for error in ends if error is not None and not isinstance(error, Overtaken)]
    if failed:
        raise failed[0]
    return store.entries_on(d)
