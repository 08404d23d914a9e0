"""Screen card balances as transactions arrive, without going through the history again.

The store keeps the last balance of every card. A screening reads what was staged since the
one before and compares each card's new transactions with each other and with that balance.
A transaction that arrives late, with a time before the card's last one, belongs between two
older ones and can settle a finding as well as make one. Only for cards with such rows is the
history read, and of this only the buckets that these cards fall into.

Each screening stores its changes to the review list: 1 for a finding that appears, -1 for
one that no longer holds. Their sum is the list that ``fraud_report`` makes from all rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.operators.fraud import amount_findings, sequence_findings
from cardsettle.session import stored
from cardsettle.sources import files
from cardsettle.sources.store import Overtaken, SettlementStore, Snapshot

#: Folders that each screening's rows are spread over by card; fixed for the life of a store.
BUCKETS = 64

_ROW = "txn_nr bigint, card_id bigint, txn_ts timestamp_ntz, old_cents bigint, new_cents bigint"
_FINDING = ["txn_nr", "card_id", "rule", "expected_cents", "actual_cents"]
_SCHEMAS = {
    "card_rows": f"{_ROW}, bucket int",
    "card_balances": _ROW,
    "card_findings": "txn_nr bigint, card_id bigint, rule string, expected_cents bigint, actual_cents bigint, change int",
}


def _read(store: SettlementStore, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return store.spark.createDataFrame([], _SCHEMAS[table])
    rows = store.spark.read.schema(f"{_SCHEMAS[table]}, run string").parquet(store.path(table))
    return rows.filter(F.col("run").isin(folders)).drop("run")


def _path(store: SettlementStore, table: str, folder: str) -> str:
    return f"{store.path(table)}/run={folder}"


def _bucket() -> Column:
    return F.pmod(F.hash("card_id"), F.lit(BUCKETS)).cast("int")


def _rows_before(store: SettlementStore, base: Snapshot, rows: DataFrame, balances: DataFrame) -> DataFrame:
    """The earlier rows that ``rows`` have to be compared with: each card's last, or all where one came late."""
    first = rows.groupBy("card_id").agg(F.min(F.struct("txn_ts", "txn_nr")).alias("first"))
    last = stored(
        balances.join(first, "card_id").withColumn("late", F.col("first") < F.struct("txn_ts", "txn_nr")).drop("first"), "last-balances"
    )
    late = last.filter("late").select("card_id", _bucket().alias("bucket"))
    buckets = [r.bucket for r in late.select("bucket").distinct().collect()]  # BUCKETS at most
    history = _read(store, "card_rows", base.tables.get("card_rows", [])).filter(F.col("bucket").isin(buckets))
    return last.filter("not late").drop("late").unionByName(history.join(late, "card_id", "left_semi").drop("bucket"))


def screen_new_rows(store: SettlementStore) -> DataFrame:
    """Screen what was staged since the last screening; returns the changes to the review list.

    A second call finds nothing new and returns no rows. Of two screenings at once, one is
    stored and the other stops.
    """
    base = store.snapshot()
    if base.last_screened == base.last_run:
        return _read(store, "card_findings", [])
    folder = store.new_folder(base.last_run)
    new = store.read("staged", base).filter(F.col("run_id") > base.last_screened)
    rows = new.filter("card_id is not null and txn_ts is not null").select("txn_nr", "card_id", "txn_ts", "old_cents", "new_cents")
    balances = _read(store, "card_balances", base.tables.get("card_balances", []))
    try:
        before = stored(_rows_before(store, base, rows, balances), "rows-before")
        appear = amount_findings(new).unionByName(sequence_findings(before.unionByName(rows))).withColumn("change", F.lit(1))
        stood = sequence_findings(before).withColumn("change", F.lit(-1))
        changes = appear.unionByName(stood).groupBy(*_FINDING).agg(F.sum("change").cast("int").alias("change")).filter("change <> 0")
        changes.write.parquet(_path(store, "card_findings", folder))

        last = F.max(F.struct("txn_ts", "txn_nr", "old_cents", "new_cents")).alias("last")
        ends = balances.unionByName(rows).groupBy("card_id").agg(last).select("card_id", "last.*")
        ends.write.parquet(_path(store, "card_balances", folder))
        # Dealt by number within a bucket, so that a card with much of the data is many tasks' work.
        spread = rows.withColumn("bucket", _bucket()).repartitionByRange("bucket", "txn_nr")
        spread.write.partitionBy("bucket").parquet(_path(store, "card_rows", folder))

        def on_top(latest: Snapshot) -> Snapshot:
            if latest.last_screened != base.last_screened:
                raise Overtaken("the same rows were screened meanwhile")
            added = {table: [*latest.tables.get(table, []), folder] for table in ("card_rows", "card_findings")}
            return replace(latest, last_screened=base.last_run, tables={**latest.tables, **added, "card_balances": [folder]})

        store.commit(on_top)
    except Exception:
        for table in _SCHEMAS:
            files.remove(store.spark, _path(store, table, folder))
        raise
    return _read(store, "card_findings", [folder])


def review_list(store: SettlementStore) -> DataFrame:
    """The findings that hold after all screenings so far, as ``fraud_report`` returns them."""
    changes = _read(store, "card_findings", store.snapshot().tables.get("card_findings", []))
    return changes.groupBy(*_FINDING).agg(F.sum("change").alias("change")).filter("change > 0").drop("change")
