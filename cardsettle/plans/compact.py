"""Merge the small files that daily runs leave behind, while readers and runs go on.

The merged rows are written to a new folder, and one commit lists it in place of the old ones.
Until then readers see the old folders and afterwards the new one, never both. The old
folders stay on disk for readers that still use an earlier commit.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.operators.replay import period_sql
from cardsettle.sources import files
from cardsettle.sources.store import SettlementStore, Snapshot, day_column

#: Merged files have about this size, and folders whose files have it are left alone. One task sorts
#: the rows of a file, which take some ten times as much memory as the file takes on disk.
FILE_BYTES = 64 << 20

TABLES = ("staged", "settlements", "lodgements", "merchant_days")


class Superseded(RuntimeError):
    """Another merge has replaced the folders that this one merged."""


def compact(store: SettlementStore, tables: tuple[str, ...] = TABLES, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge folders whose files are smaller than ``file_bytes`` on average; returns the tables changed.

    Large files are never rewritten, so the work follows what was added since the last merge.
    """
    start = store.snapshot()
    merged, folder = {}, store.new_folder(start.last_run)
    for table in tables:
        sizes = {name: files.size_and_count(store.spark, f"{store.path(table)}/{name}") for name in start.tables.get(table, [])}
        small = {name: found for name, found in sizes.items() if found[0] < file_bytes * found[1]}
        n_files = -(-sum(size for size, _ in small.values()) // file_bytes)
        if sum(count for _, count in small.values()) > n_files:
            store.write(store.read_folders(table, list(small)), table, folder, n_files)
            merged[table] = set(small)

    def swap(latest: Snapshot) -> Snapshot:
        if any(not names <= set(latest.tables[table]) for table, names in merged.items()):
            raise Superseded("the folders were merged by someone else")
        # Runs committed since the start keep their folders.
        kept = {table: [folder, *(n for n in latest.tables[table] if n not in names)] for table, names in merged.items()}
        return replace(latest, tables={**latest.tables, **kept})

    if merged:
        store.commit(swap)
    return list(merged)


def rows_by_day(store: SettlementStore, tables: tuple[str, ...] = ("staged", "settlements", "lodgements")) -> DataFrame:
    """``table_name, business_date, n_rows``: the rows that each day's run added to each table."""
    counts = [
        store.read(table).groupBy(F.lit(table).alias("table_name"), F.col(day_column(table)).alias("business_date")).agg(F.count("*").alias("n_rows"))
        for table in tables
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB): the rows that settling every day of the period stores.
ROWS_BY_DAY_SQL = period_sql("""
SELECT 'staged' AS table_name, download_day AS business_date, count(*) AS n_rows FROM first_days GROUP BY download_day
UNION ALL SELECT 'settlements', settle_date, count(*) FROM entries GROUP BY settle_date
UNION ALL SELECT 'lodgements', settle_date, count(*) FROM stamps GROUP BY settle_date""")
