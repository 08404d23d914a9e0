"""Queries over the append-only run ledger (``run_events``).

Events are ``run_id, business_date, event_seq, event_ts, outcome, remarks``: a
``started`` event (seq 1, outcome NULL), then ``Success``/``Completed`` or
``Fail``/<step>, and possibly a later ``Fail`` of the export after a success. Identical
event rows are logged twice at times; every query counts them once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.sources.store import FAIL, SUCCESS


def _events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates()


def run_guard(events: DataFrame, d: dt.date) -> DataFrame:
    """``business_date, already_settled``: true when a run succeeded for ``d`` or later."""
    done = events.filter((F.col("outcome") == SUCCESS) & (F.col("business_date") >= F.lit(d))).agg(F.count(F.lit(1)).alias("n"))
    return done.select(F.lit(d).alias("business_date"), (F.col("n") > 0).alias("already_settled"))


def run_status(events: DataFrame) -> DataFrame:
    """Per run: start, end (time of its success), and the outcome and remarks of its last event."""
    e = _events(events)
    return e.groupBy("run_id").agg(
        F.min("business_date").alias("business_date"),
        F.min(F.when(F.col("event_seq") == 1, F.col("event_ts"))).alias("run_start"),
        F.min(F.when(F.col("outcome") == SUCCESS, F.col("event_ts"))).alias("run_end"),
        F.max_by(F.struct("outcome", "remarks"), F.struct("event_seq", "event_ts")).alias("_last"),
    ).select("run_id", "business_date", "run_start", "run_end", F.col("_last.outcome").alias("outcome"), F.col("_last.remarks").alias("remarks"))


def run_history_daily(events: DataFrame) -> DataFrame:
    """Per business date: runs tried, runs that never succeeded, and when the day was settled."""
    e = _events(events)
    per_run = e.groupBy("business_date", "run_id").agg(
        F.max(F.col("outcome") == SUCCESS).alias("ok"),
        F.min(F.when(F.col("outcome") == SUCCESS, F.col("event_ts"))).alias("ok_at"),
        F.min(F.when(F.col("event_seq") == 1, F.col("event_ts"))).alias("start_at"),
    )
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return per_run.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum(F.when(ok, F.lit(0)).otherwise(F.lit(1))).cast("bigint").alias("n_failed"),
        F.max(ok).alias("settled"),
        F.min("ok_at").alias("settled_at"),
        F.min("start_at").alias("first_start"),
    )


def export_failures(events: DataFrame) -> DataFrame:
    """Runs that committed and then failed a later step (their bank file needs re-export)."""
    e = _events(events)
    ok = e.filter(F.col("outcome") == SUCCESS).groupBy("run_id").agg(F.min("event_seq").alias("_ok_seq"))
    fails = e.filter(F.col("outcome") == FAIL).join(ok, "run_id").filter(F.col("event_seq") > F.col("_ok_seq"))
    last = fails.groupBy("run_id").agg(F.max_by(F.struct("business_date", "remarks", "event_ts"), F.struct("event_seq", "event_ts")).alias("f"))
    return last.select(
        "run_id", F.col("f.business_date").alias("business_date"), F.col("f.remarks").alias("failed_step"), F.col("f.event_ts").alias("fail_ts")
    )


def settlement_calendar_gaps(events: DataFrame) -> DataFrame:
    """Dates between the first and last business date with no successful run."""
    e = _events(events)
    span = e.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("business_date"))
    per_day = e.groupBy("business_date").agg(
        F.count_distinct("run_id").alias("n_runs"), F.max(F.col("outcome") == SUCCESS).alias("ok")
    )
    joined = days.join(per_day, "business_date", "left")
    return joined.filter(~F.coalesce(F.col("ok"), F.lit(False))).select(
        "business_date", F.coalesce(F.col("n_runs"), F.lit(0)).cast("bigint").alias("n_runs")
    )


def open_runs(events: DataFrame, d: dt.date) -> DataFrame:
    """Runs for ``d`` that started but logged no outcome: they stopped part way."""
    e = _events(events).filter(F.col("business_date") == F.lit(d))
    return e.groupBy("run_id").agg(F.count("outcome").alias("n_outcomes"), F.max("event_seq").alias("last_seq")).filter(F.col("n_outcomes") == 0)



# Reference SQL (DuckDB) for the ledger queries over ``run_events``; business date 2024-02-15.
RUN_GUARD_SQL = """
SELECT DATE '2024-02-15' AS business_date,
       count(*) > 0 AS already_settled
FROM run_events WHERE outcome = 'Success' AND business_date >= DATE '2024-02-15'"""

RUN_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
last_event AS (
  SELECT run_id, outcome, remarks,
         row_number() OVER (PARTITION BY run_id ORDER BY event_seq DESC, event_ts DESC) AS r FROM e)
SELECT e.run_id, min(e.business_date) AS business_date,
       min(CASE WHEN e.event_seq = 1 THEN e.event_ts END) AS run_start,
       min(CASE WHEN e.outcome = 'Success' THEN e.event_ts END) AS run_end,
       l.outcome, l.remarks
FROM e JOIN last_event l ON e.run_id = l.run_id AND l.r = 1
GROUP BY e.run_id, l.outcome, l.remarks"""

RUN_HISTORY_DAILY_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
runs AS (
  SELECT business_date, run_id, bool_or(coalesce(outcome = 'Success', false)) AS ok,
         min(CASE WHEN outcome = 'Success' THEN event_ts END) AS ok_at,
         min(CASE WHEN event_seq = 1 THEN event_ts END) AS start_at
  FROM e GROUP BY business_date, run_id)
SELECT business_date, count(*) AS n_runs, CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS n_failed,
       bool_or(ok) AS settled, min(ok_at) AS settled_at, min(start_at) AS first_start
FROM runs GROUP BY business_date"""

EXPORT_FAILURES_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
ok AS (SELECT run_id, min(event_seq) AS ok_seq FROM e WHERE outcome = 'Success' GROUP BY run_id),
fails AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.run_id ORDER BY e.event_seq DESC, e.event_ts DESC) AS r
  FROM e JOIN ok ON e.run_id = ok.run_id WHERE e.outcome = 'Fail' AND e.event_seq > ok.ok_seq)
SELECT run_id, business_date, remarks AS failed_step, event_ts AS fail_ts FROM fails WHERE r = 1"""

SETTLEMENT_CALENDAR_GAPS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
span AS (
  SELECT CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE) AS business_date
  FROM e),
per_day AS (
  SELECT business_date, count(DISTINCT run_id) AS n_runs, bool_or(coalesce(outcome = 'Success', false)) AS ok
  FROM e GROUP BY business_date)
SELECT s.business_date, CAST(coalesce(p.n_runs, 0) AS BIGINT) AS n_runs
FROM span s LEFT JOIN per_day p ON s.business_date = p.business_date
WHERE NOT coalesce(p.ok, false)"""
