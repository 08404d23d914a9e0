"""The transaction feed: visibility by download day, first versions and ingest batches.

A transaction number may arrive more than once: as an identical repeat in the same
collection, or re-sent days later, possibly with other values. Only its *first version*
(earliest download, a missing download time counting as earliest) is ever staged or paid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.functions.checks import fail_if
from cardsettle.functions.dates import day_of, day_start
from cardsettle.schemas import FEED_COLUMNS

_NON_KEY = [c for c in FEED_COLUMNS if c != "txn_nr"]


def earliest_download_day(feed: DataFrame) -> Column:
    """The first download day of the whole feed, as a scalar subquery inside the plan.

    Rows with no download time are treated as collected on this day.
    """
    return feed.select(F.min(day_of("download_ts"))).scalar()


def with_download_day(df: DataFrame, earliest: Column) -> DataFrame:
    """Add ``download_day``: the calendar day of ``download_ts``, or ``earliest`` when it is null."""
    return df.withColumn("download_day", F.coalesce(day_of("download_ts"), earliest))


def visible_on(feed: DataFrame, d: dt.date) -> DataFrame:
    """Feed rows downloaded on or before ``d``; rows with no download time are always visible.

    Written as a range on the raw timestamp so that Parquet row groups are skipped.
    """
    end = day_start(d + dt.timedelta(days=1))
    return feed.filter((F.col("download_ts") < end) | F.col("download_ts").isNull())


def downloaded_on(feed: DataFrame, d: dt.date) -> DataFrame:
    """Feed rows whose download day is ``d`` (the rows with no download time belong to the
    feed's earliest download day)."""
    start, end = day_start(d), day_start(d + dt.timedelta(days=1))
    on_day = (F.col("download_ts") >= start) & (F.col("download_ts") < end)
    undated = F.col("download_ts").isNull() & (earliest_download_day(feed) == F.lit(d))
    return feed.filter(on_day | undated)


def first_versions(feed: DataFrame, what: str = "transaction") -> DataFrame:
    """One row per ``txn_nr``: its earliest-downloaded version, exact repeats collapsed.

    One hash aggregation on ``txn_nr`` with map-side partial aggregation, so a number that
    repeats many times costs no more than one that does not. Two *different* rows tying as
    the first version make the job fail instead of choosing one. A null ``txn_nr`` fails too.
    A feed of fewer columns is shuffled and compared by these alone.
    """
    dl = F.col("download_ts")
    others = [c for c in _NON_KEY[1:] if c in feed.columns]
    # Ordered so that the minimum is the earliest download, a null download first.
    earliest_first = F.struct(dl.isNotNull().alias("k0"), dl.alias("k1"), *[F.col(c) for c in others])
    # Ordered so that the maximum is the earliest download; among equals it picks the
    # largest remaining values, so it differs from the minimum only on a conflict.
    reversed_key = F.expr("timestampdiff(MICROSECOND, download_ts, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    earliest_last = F.struct(dl.isNull().alias("k0"), reversed_key.alias("k1"), *[F.col(c) for c in others])
    checked = fail_if(feed, F.col("txn_nr").isNull(), f"{what} feed has a null txn_nr")
    agg = checked.groupBy("txn_nr").agg(F.min(earliest_first).alias("lo"), F.max(earliest_last).alias("hi"))
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"lo.{c}").eqNullSafe(F.col(f"hi.{c}"))
    agg = fail_if(agg, ~same, F.concat(F.lit("conflicting first versions of txn_nr "), F.col("txn_nr").cast("string")))
    return agg.select("txn_nr", F.col("lo.k1").alias("download_ts"), *[F.col(f"lo.{c}").alias(c) for c in others])


def first_versions_with_day(feed: DataFrame) -> DataFrame:
    """First versions plus their ``download_day``."""
    return with_download_day(first_versions(feed), earliest_download_day(feed))


def staged_before(feed: DataFrame, d: dt.date) -> DataFrame:
    """``txn_nr`` of every transaction staged by a run before ``d``: any row downloaded earlier."""
    end = day_start(d)
    return feed.filter((F.col("download_ts") < end) | (F.col("download_ts").isNull() & (earliest_download_day(feed) < F.lit(d)))).select("txn_nr")


def new_transactions(feed: DataFrame, d: dt.date) -> DataFrame:
    """Rows visible on ``d`` whose number was not staged before ``d``, unchanged, repeats kept.

    Only the day's rows can belong to numbers first seen on ``d``, so this is the day's
    batch minus the numbers seen earlier: a key-only anti join.
    """
    return downloaded_on(feed, d).join(staged_before(feed, d), "txn_nr", "left_anti")


def ingest_batch(feed: DataFrame, staged_keys: DataFrame, d: dt.date) -> DataFrame:
    """The rows one day's ingest appends: first versions of all numbers visible on ``d`` that are
    not in ``staged_keys``, however old, exact repeats collapsed, unsettled.

    So a day without a run, or a row that arrives without a download time, is caught up by
    the next run.
    """
    # A null number matches nothing, stays in the batch and fails there.
    fresh = first_versions(visible_on(feed, d).join(staged_keys.select("txn_nr"), "txn_nr", "left_anti"), what="day's")
    return fresh.select(*FEED_COLUMNS, F.lit(None).cast("string").alias("lodgement_ref"))


def resent_conflicts(feed: DataFrame) -> DataFrame:
    """Later versions of each transaction number, with whether the amount changed.

    A partially aggregated minimum per ``txn_nr`` finds the first version and is joined
    back on the number, so a number sent very many times is split by the skew join rather
    than sorted in one task; identical later rows count once.
    """
    first = feed.groupBy(F.col("txn_nr").alias("_nr")).agg(
        F.min(F.struct(F.col("download_ts").isNotNull().alias("k0"), F.col("download_ts").alias("ts"), F.col("amount_cents").alias("amt"))).alias("_first")
    )
    rows = feed.join(first, feed["txn_nr"].eqNullSafe(first["_nr"])).drop("_nr")
    later = rows.filter(
        F.col("download_ts").isNotNull() & (F.col("_first.ts").isNull() | (F.col("download_ts") > F.col("_first.ts")))
    ).dropDuplicates(FEED_COLUMNS)
    return later.select(
        "txn_nr",
        F.col("_first.ts").alias("first_download_ts"),
        F.col("download_ts").alias("resend_download_ts"),
        F.col("_first.amt").alias("first_amount_cents"),
        F.col("amount_cents").alias("resend_amount_cents"),
        (~F.col("_first.amt").eqNullSafe(F.col("amount_cents"))).alias("amount_changed"),
    )


def feed_validation_report(feed: DataFrame, terminals: DataFrame) -> DataFrame:
    """Data-quality counts per download day: repeats, re-sends, nulls, unknown terminals,
    broken balance arithmetic and refunds."""
    distinct_rows = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    key = F.struct(F.col("download_ts").isNotNull().alias("k0"), F.col("download_ts").alias("k1"))
    first_keys = distinct_rows.groupBy(F.col("txn_nr").alias("_nr")).agg(F.min(key).alias("_first_key"))
    ranked = (
        distinct_rows.join(first_keys, distinct_rows["txn_nr"].eqNullSafe(first_keys["_nr"]))
        .withColumn("_is_first", key == F.col("_first_key"))
        .drop("_nr", "_first_key")
    )
    known = terminals.select("terminal_id").distinct().withColumn("_known", F.lit(True))
    rows = ranked.join(known, "terminal_id", "left")
    rows = with_download_day(rows, earliest_download_day(feed))
    k = F.col("_k")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, k).otherwise(F.lit(0))).cast("bigint")

    arithmetic = (
        F.col("old_cents").isNotNull()
        & F.col("amount_cents").isNotNull()
        & F.col("new_cents").isNotNull()
        & (F.col("new_cents") != F.col("old_cents") - F.col("amount_cents"))
    )
    return rows.groupBy(F.col("download_day").alias("download_day")).agg(
        F.sum(k).cast("bigint").alias("n_rows"),
        F.sum(k - 1).cast("bigint").alias("n_repeats"),
        F.sum(F.when(~F.col("_is_first"), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("n_resends"),
        weighted(F.col("terminal_id").isNull()).alias("n_null_terminal"),
        weighted(F.col("amount_cents").isNull()).alias("n_null_amount"),
        weighted(F.col("terminal_id").isNotNull() & F.col("_known").isNull()).alias("n_unknown_terminal"),
        weighted(arithmetic).alias("n_arithmetic"),
        weighted(F.col("amount_cents") < 0).alias("n_refunds"),
    )


# Reference SQL (DuckDB) for the feed queries, over the input tables registered as views
# under their own names; used to check the Spark plans. Business date 2024-02-15.
FIRST_VERSIONS_CTES = """
feed_rows AS (SELECT DISTINCT * FROM card_txns),
first_keys AS (
  SELECT txn_nr, min(coalesce(download_ts, TIMESTAMP '0001-01-01 00:00:00')) AS first_ts
  FROM feed_rows GROUP BY txn_nr),
first_versions AS (
  SELECT f.txn_nr, f.download_ts, f.terminal_id, f.card_id, f.txn_ts, f.old_cents, f.amount_cents,
         f.new_cents, f.status, f.error_code
  FROM feed_rows f JOIN first_keys k
    ON f.txn_nr = k.txn_nr AND coalesce(f.download_ts, TIMESTAMP '0001-01-01 00:00:00') = k.first_ts),
first_days AS (
  SELECT *, coalesce(CAST(download_ts AS DATE),
                     (SELECT min(CAST(download_ts AS DATE)) FROM card_txns)) AS download_day
  FROM first_versions)"""

FEED_COLUMNS_SQL = "txn_nr, download_ts, terminal_id, card_id, txn_ts, old_cents, amount_cents, new_cents, status, error_code"

SCAN_TRANSACTIONS_SQL = """
SELECT * FROM card_txns
WHERE download_ts < TIMESTAMP '2024-02-16 00:00:00' OR download_ts IS NULL"""

DEDUPLICATED_FEED_SQL = f"WITH {FIRST_VERSIONS_CTES} SELECT {FEED_COLUMNS_SQL} FROM first_versions"

NEW_TRANSACTIONS_SQL = f"""
WITH {FIRST_VERSIONS_CTES},
feed_days AS (
  SELECT *, coalesce(CAST(download_ts AS DATE),
                     (SELECT min(CAST(download_ts AS DATE)) FROM card_txns)) AS download_day
  FROM card_txns)
SELECT {FEED_COLUMNS_SQL} FROM feed_days
WHERE download_day <= DATE '2024-02-15'
  AND txn_nr NOT IN (SELECT txn_nr FROM first_days WHERE download_day < DATE '2024-02-15')"""

INGEST_NEW_TRANSACTIONS_SQL = f"""
WITH {FIRST_VERSIONS_CTES}
SELECT {FEED_COLUMNS_SQL}, CAST(NULL AS VARCHAR) AS lodgement_ref
FROM first_days WHERE download_day = DATE '2024-02-15'"""

RESENT_CONFLICTS_SQL = f"""
WITH {FIRST_VERSIONS_CTES},
first_one AS (
  -- one first version per number even where first versions conflict, so that each later
  -- version is listed once; a null amount counts as the smallest
  SELECT txn_nr, download_ts,
         CASE WHEN count(*) > count(amount_cents) THEN NULL ELSE min(amount_cents) END AS amount_cents
  FROM first_versions GROUP BY txn_nr, download_ts),
later AS (
  SELECT DISTINCT r.* FROM card_txns r JOIN first_one f ON r.txn_nr = f.txn_nr
  WHERE r.download_ts IS NOT NULL AND (f.download_ts IS NULL OR r.download_ts > f.download_ts))
SELECT l.txn_nr, f.download_ts AS first_download_ts, l.download_ts AS resend_download_ts,
       f.amount_cents AS first_amount_cents, l.amount_cents AS resend_amount_cents,
       (f.amount_cents IS DISTINCT FROM l.amount_cents) AS amount_changed
FROM later l JOIN first_one f ON l.txn_nr = f.txn_nr"""

FEED_VALIDATION_REPORT_SQL = f"""
WITH {FIRST_VERSIONS_CTES},
grouped AS (
  SELECT txn_nr, download_ts, terminal_id, card_id, txn_ts, old_cents, amount_cents, new_cents,
         status, error_code, count(*) AS k
  FROM card_txns GROUP BY ALL),
marked AS (
  SELECT g.*,
         coalesce(CAST(g.download_ts AS DATE),
                  (SELECT min(CAST(download_ts AS DATE)) FROM card_txns)) AS download_day,
         coalesce(g.download_ts, TIMESTAMP '0001-01-01 00:00:00') = fk.first_ts AS is_first,
         g.terminal_id IS NOT NULL
           AND g.terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL) AS unknown
  FROM grouped g JOIN first_keys fk ON g.txn_nr = fk.txn_nr)
SELECT download_day,
       CAST(sum(k) AS BIGINT) AS n_rows,
       CAST(sum(k - 1) AS BIGINT) AS n_repeats,
       CAST(sum(CASE WHEN is_first THEN 0 ELSE 1 END) AS BIGINT) AS n_resends,
       CAST(sum(CASE WHEN terminal_id IS NULL THEN k ELSE 0 END) AS BIGINT) AS n_null_terminal,
       CAST(sum(CASE WHEN amount_cents IS NULL THEN k ELSE 0 END) AS BIGINT) AS n_null_amount,
       CAST(sum(CASE WHEN unknown THEN k ELSE 0 END) AS BIGINT) AS n_unknown_terminal,
       CAST(sum(CASE WHEN new_cents <> old_cents - amount_cents THEN k ELSE 0 END) AS BIGINT) AS n_arithmetic,
       CAST(sum(CASE WHEN amount_cents < 0 THEN k ELSE 0 END) AS BIGINT) AS n_refunds
FROM marked GROUP BY download_day"""
