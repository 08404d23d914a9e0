"""Settle every day of a period in one job and persist what the daily runs would have.

The first versions of the feed are written as the staged rows of every day, read back,
and the whole period is settled from the stored rows by the carry-forward replay
(``operators.replay``). Entries and stamps of all days are written with one partitioned
write per table, what is still unpaid is left for the next daily run, and the ledger receives a
``started`` and a ``Success`` event per day. As in a daily run, entries without usable bank
details and days that do not balance stop the job. One commit after these checks makes all of
it visible, so a backfill that stops part way leaves the store as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.functions.dates import day_of
from cardsettle.operators.feed import earliest_download_day, first_versions, with_download_day
from cardsettle.operators.replay import settle_period
from cardsettle.operators.dimensions import attribute_merchants
from cardsettle.plans.daily import ADDED, SettlementError, balanced_days, bank_details_checked, export_bank_files, staged_takings
from cardsettle.schemas import FEED_COLUMNS, SETTLEMENT_COLUMNS
from cardsettle.sources.feedfiles import finished_files
from cardsettle.sources.store import FAIL, SUCCESS, Overtaken, SettlementStore, Snapshot, day_column
from cardsettle.sources.tables import Tables


def _with_run_day(first: DataFrame, start: dt.date, run_days: list[dt.date]) -> DataFrame:
    """Add ``business_date``, the first of ``run_days`` on or after the download day; later rows drop out."""
    calendar, day = [], min(start, run_days[0])
    for run_day in run_days:
        while day <= run_day:
            calendar.append((day, run_day))
            day += dt.timedelta(days=1)
    days = first.sparkSession.createDataFrame(calendar, "download_day date, business_date date")
    return first.join(days, "download_day")


def run_backfill(
    tables: Tables,
    store: SettlementStore,
    through: dt.date | None = None,
    export: bool = True,
    file_seq: int = 1,
    run_days: list[dt.date] | None = None,
) -> DataFrame:
    """Settle every day from the first download to ``through`` (the last download by default)
    into an empty store; returns the committed entries.

    With ``run_days`` only these days settle: what was downloaded since the run day before
    waits for the next one, and downloads after the last stay out.
    """
    spark = store.spark
    if store.snapshot().last_run:
        raise SettlementError("backfill needs a store with no settled run")
    nothing = store.read("settlements").select(*SETTLEMENT_COLUMNS)
    start, last = tables.feed.select(F.min(day_of("download_ts")), F.max(day_of("download_ts"))).first()
    if start is None or run_days == [] or (through is not None and through < start and run_days is None):
        return nothing
    first = with_download_day(first_versions(tables.feed), earliest_download_day(tables.feed))
    if run_days is None:
        last, origin = through or last, start
        staged = first.withColumn("business_date", F.col("download_day")).filter(F.col("business_date") <= F.lit(last))
        run_days = [start + dt.timedelta(days=i) for i in range((last - start).days + 1)]
    else:
        run_days = sorted(set(run_days))
        last, origin = run_days[-1], run_days[0]
        staged = _with_run_day(first, start, run_days)
    base = store.claim_runs((last - origin).days + 1)
    folder = store.new_folder(base)

    def run_of(day_col: str) -> Column:
        return (F.lit(base) + F.datediff(F.col(day_col), F.lit(origin))).cast("bigint")

    def write(rows: DataFrame, table: str) -> DataFrame:
        return store.write(rows.withColumn("run_id", run_of(day_column(table))), table, folder)

    stored = write(staged, "staged")
    store.seen.add(stored, folder)
    files, _ = finished_files(tables.feed, last)
    write(files.withColumn("business_date", F.lit(last)), "feed_files")
    takings = staged_takings(attribute_merchants(stored, tables.terminals, tables.merchants), "business_date")
    write(takings, "merchant_days")
    days = spark.createDataFrame([(d,) for d in run_days], "settle_date date")
    period = settle_period(tables, stored.select(*FEED_COLUMNS, F.col("business_date").alias("download_day")), days=days)
    entries = write(bank_details_checked(period.entries), "settlements")
    stamps = write(period.stamps, "lodgements")
    if balanced_days(entries, stamps).count() != len(run_days):
        raise SettlementError("the backfill does not balance on every day")
    left = stored.select(*FEED_COLUMNS).join(stamps.select("txn_nr"), "txn_nr", "left_anti")
    write(left.withColumn("business_date", F.lit(last)), "carried")
    events = days.select(
        F.col("settle_date").alias("business_date"),
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("event_seq"), F.lit(None).cast("string").alias("outcome"), F.lit("started").alias("remarks")),
                F.struct(F.lit(2).alias("event_seq"), F.lit(SUCCESS).alias("outcome"), F.lit("Completed").alias("remarks")),
            )
        ).alias("e"),
    ).select("business_date", "e.event_seq", F.localtimestamp().alias("event_ts"), "e.outcome", "e.remarks")
    logged = write(events, "successes")

    def on_top(latest: Snapshot) -> Snapshot:
        if latest.last_run:
            raise Overtaken(f"run {latest.last_run} was committed during the backfill")
        return latest.plus(folder, ADDED, base + (last - origin).days)

    store.commit(on_top)
    if export:
        try:
            export_bank_files(store, days, file_seq)
        except Exception:
            failed = logged.filter("event_seq = 2").withColumn("event_seq", F.lit(3))
            store.log_events(failed.withColumn("outcome", F.lit(FAIL)).withColumn("remarks", F.lit("export")))
            raise
    return store.read("settlements").select(*SETTLEMENT_COLUMNS)
