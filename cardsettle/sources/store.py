"""The append-only settlement store.

Parquet files cannot be updated in place, so every write makes a new folder,
``<table>/<name>``, with rows range-sorted by day so that date filters skip row groups. A
folder counts only once a *commit* lists it. Commits are small numbered files in ``log``;
each lists all folders of all tables, and readers use the newest. A commit's file is created
only if its number is free. So a run is visible as a whole or not at all, readers see one
state of all tables, and of two runs that build on the same commit only one can follow it:
the other finds its number taken and stops. No lock can be left behind by a crash.

Tables: ``staged`` transactions, their numbers in ``seen`` (see ``sources.seen``),
``settlements`` (entries), ``lodgements`` (which entry paid a transaction), ``carried`` (what
the last run left unpaid), ``merchant_days`` (takings staged per merchant and run),
``feed_files`` (files of the feed that were read) and ``successes``; the ``card_`` tables belong
to ``cardsettle.plans.screening``. The ``run_events``
ledger has these successes and, beside the commits, the starts and failures of all runs.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsettle.schemas import FEED_COLUMNS, FEED_SCHEMA, LODGEMENT_SCHEMA, RUN_EVENTS_SCHEMA, SETTLEMENT_SCHEMA
from cardsettle.sources import files
from cardsettle.sources.seen import SeenNumbers

SUCCESS = "Success"
FAIL = "Fail"

MERCHANT_DAYS_SCHEMA = T.StructType(
    [T.StructField("merchant_id", T.LongType()), T.StructField("day_cents", T.LongType()), T.StructField("n_txns", T.LongType())]
)
FEED_FILES_SCHEMA = T.StructType([T.StructField("file", T.StringType())])

# The columns of each table, and the day and the column that its rows are sorted by.
_LAYOUT = {
    "staged": (FEED_SCHEMA, "business_date", "txn_nr"),
    "carried": (FEED_SCHEMA, "business_date", "txn_nr"),
    "settlements": (SETTLEMENT_SCHEMA, "settle_date", "lodgement_ref"),
    "lodgements": (LODGEMENT_SCHEMA, "settle_date", "txn_nr"),
    "merchant_days": (MERCHANT_DAYS_SCHEMA, "business_date", "merchant_id"),
    "feed_files": (FEED_FILES_SCHEMA, "business_date", "file"),
    "successes": (RUN_EVENTS_SCHEMA, "business_date", "event_seq"),
}


class Overtaken(RuntimeError):
    """Another run has been committed since this one started, so this one cannot be."""


def day_column(table: str) -> str:
    return _LAYOUT[table][1]


def _stored_schema(table: str) -> T.StructType:
    schema, day, _ = _LAYOUT[table]
    fields = [f for f in schema.fields if f.name not in (day, "run_id")]
    return T.StructType([*fields, T.StructField(day, T.DateType()), T.StructField("run_id", T.LongType())])


@dataclass(frozen=True)
class Snapshot:
    """The folders of each table as of one commit, the last run it includes and the last whose cards were screened."""

    version: int = 0
    last_run: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    last_screened: int = 0

    def plus(self, folder: str, tables: list[str], last_run: int) -> Snapshot:
        added = {t: [*self.tables.get(t, []), folder] for t in tables}
        # What one run left unpaid is out of date after the next.
        return replace(self, last_run=last_run, tables={**self.tables, **added, "carried": [folder]})


class SettlementStore:
    """Tables of settled runs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seen = SeenNumbers(spark, f"{self.root}/seen")

    # -- paths ---------------------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def bank_file_dir(self) -> str:
        return f"{self.root}/bank_files"

    def report_dir(self) -> str:
        return f"{self.root}/reports"

    # -- commits -------------------------------------------------------------------------
    def snapshot(self) -> Snapshot:
        """The newest commit."""
        names = [name for name in files.names_in(self.spark, self.path("log")) if name.endswith(".json") and name[0] != "."]
        return Snapshot(**json.loads(files.read_text(self.spark, f"{self.path('log')}/{names[-1]}"))) if names else Snapshot()

    def commit(self, change: Callable[[Snapshot], Snapshot]) -> Snapshot:
        """Make ``change`` to the newest commit the next one; it raises if it no longer applies."""
        while True:
            latest = self.snapshot()
            new = replace(change(latest), version=latest.version + 1)
            if files.create_new(self.spark, f"{self.path('log')}/{new.version:010d}.json", json.dumps(vars(new))):
                return new

    def claim_runs(self, count: int = 1) -> int:
        """The first of ``count`` run ids that nobody else has or gets."""
        folder = self.path("run_ids")  # one file for each claim, with the first id after it
        while True:
            claims = [name for name in files.names_in(self.spark, folder) if name[0] != "."]
            first = int(files.read_text(self.spark, f"{folder}/{claims[-1]}")) if claims else 1
            if files.create_new(self.spark, f"{folder}/{len(claims) + 1:010d}", str(first + count)):
                return first

    # -- ledger --------------------------------------------------------------------------
    def events(self) -> DataFrame:
        """The events of all runs."""
        columns = [f.name for f in RUN_EVENTS_SCHEMA.fields]
        committed = self.read("successes").select(*columns)
        if not files.exists(self.spark, self.path("run_events")):
            return committed
        others = self.spark.read.schema(RUN_EVENTS_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path("run_events"))
        return others.unionByName(committed)

    def committed_run_ids(self) -> list[int]:
        """Ids of the runs with a ``Success`` event: one for each day settled."""
        committed = self.read("successes").filter(F.col("outcome") == SUCCESS)
        return sorted(r.run_id for r in committed.select("run_id").distinct().collect())

    def log_events(self, events: DataFrame) -> None:
        """Append events (``RUN_EVENTS_SCHEMA`` columns) that no commit depends on."""
        rows = events.select(*[F.col(f.name).cast(f.dataType) for f in RUN_EVENTS_SCHEMA.fields])
        rows.coalesce(1).write.parquet(f"{self.path('run_events')}/{uuid.uuid4().hex}")

    def event(self, run_id: int, business_date: dt.date, seq: int, outcome: str | None, remarks: str) -> DataFrame:
        return self.spark.createDataFrame([(run_id, business_date, seq, dt.datetime.now(), outcome, remarks)], RUN_EVENTS_SCHEMA)

    def log_failure(self, run_id: int, business_date: dt.date, remarks: str) -> None:
        """End a run that was not committed; of several that try, such as itself and a later run, one does."""
        if files.create_new(self.spark, f"{self.path('ended_runs')}/{run_id:010d}", remarks):
            self.log_events(self.event(run_id, business_date, 2, FAIL, remarks))

    # -- tables --------------------------------------------------------------------------
    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """The rows of some writes of ``table``, committed or not."""
        schema = _stored_schema(table)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path(table)}/{name}" for name in folders])

    def read(self, table: str, at: Snapshot | None = None) -> DataFrame:
        """The committed rows of ``table``, now or as of another commit."""
        return self.read_folders(table, (at or self.snapshot()).tables.get(table, []))

    def read_folder(self, table: str, folder: str) -> DataFrame:
        return self.read_folders(table, [folder])

    def carried_rows(self, at: Snapshot | None = None) -> DataFrame:
        """The transactions that the last committed run left unpaid; no other folder is read."""
        return self.read("carried", at).select(*FEED_COLUMNS)

    def new_folder(self, run_id: int) -> str:
        return f"run-{run_id}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, table: str, folder: str, n_files: int | None = None) -> DataFrame:
        """Write rows, which carry the table's day column and ``run_id``, and read them back.

        They are range-partitioned, so each task writes a contiguous slice: the file count
        follows the data volume, unless it is given, and a large day is spread over many tasks.
        """
        _, *order = _LAYOUT[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in _stored_schema(table).fields])
        out = out.repartitionByRange(*order) if n_files is None else out.repartitionByRange(n_files, *order).sortWithinPartitions(*order)
        out.write.parquet(f"{self.path(table)}/{folder}")
        return self.read_folder(table, folder)

    def discard(self, folder: str) -> None:
        """Remove what a run wrote to ``folder``, which it must have named itself and not committed."""
        for table in _LAYOUT:
            files.remove(self.spark, f"{self.path(table)}/{folder}")
        files.remove(self.spark, self.seen.part_path(folder))

    def entries_on(self, d: dt.date) -> DataFrame:
        """Committed settlement entries of one settle date."""
        cols = [f.name for f in SETTLEMENT_SCHEMA.fields]
        return self.read("settlements").filter(F.col("settle_date") == F.lit(d)).select(*cols)
