"""Payments that cardholders are likely to dispute, with the evidence for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.operators.feed import FIRST_VERSIONS_CTES
from cardsettle.operators.fraud import arithmetic_breaks, double_taps
from cardsettle.operators.sequence import micros, with_previous

_EVIDENCE = ["related_txn_nr", "gap_us", "expected_cents", "actual_cents"]


def after_idle_terminal(first: DataFrame, idle_days: int = 28) -> DataFrame:
    """``txn_nr, related_txn_nr, gap_us``: transactions at terminals that had been unused for ``idle_days``."""
    used = first.filter("terminal_id is not null and txn_ts is not null").select("txn_nr", "terminal_id", "txn_ts")
    gap = micros("txn_ts") - micros("prev_txn_ts")
    rows = with_previous(used, ["terminal_id"], "txn_ts", "txn_nr", ["txn_nr"]).withColumn("gap_us", gap.cast("bigint"))
    return rows.filter(F.col("gap_us") >= idle_days * 86_400_000_000).select("txn_nr", F.col("prev_txn_nr").alias("related_txn_nr"), "gap_us")


def dispute_candidates(first: DataFrame, idle_days: int = 28) -> DataFrame:
    """One row per payment and reason: ``double_tap``, ``wrong_balance`` or ``idle_terminal``.

    Only payments above 0 by known cards count, but any transaction can be the earlier one that
    the evidence names. Evidence that a reason has no use for is null.
    """
    def because(reason: str, found: DataFrame) -> DataFrame:
        kept = [F.col(c).cast("bigint") if c in found.columns else F.lit(None).cast("bigint").alias(c) for c in _EVIDENCE]
        return found.select("txn_nr", F.lit(reason).alias("reason"), *kept)

    reasons = because("double_tap", double_taps(first).withColumnRenamed("previous_txn_nr", "related_txn_nr"))
    reasons = reasons.unionByName(because("wrong_balance", arithmetic_breaks(first)))
    reasons = reasons.unionByName(because("idle_terminal", after_idle_terminal(first, idle_days)))
    payments = first.filter("card_id is not null and amount_cents > 0").select("txn_nr", "card_id", "terminal_id", "amount_cents")
    return payments.join(reasons, "txn_nr").select("card_id", "txn_nr", "reason", "terminal_id", "amount_cents", *_EVIDENCE)


# Reference SQL (DuckDB): plain windows over each card and terminal.
CARD_DISPUTE_CANDIDATES_SQL = f"""
WITH {FIRST_VERSIONS_CTES},
taps AS (
  SELECT txn_nr, lag(txn_nr) OVER w AS before, epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER w) AS gap FROM first_versions
  WHERE card_id IS NOT NULL AND terminal_id IS NOT NULL AND txn_ts IS NOT NULL AND amount_cents IS NOT NULL
  WINDOW w AS (PARTITION BY card_id, terminal_id, amount_cents ORDER BY txn_ts, txn_nr)),
uses AS (
  SELECT txn_nr, lag(txn_nr) OVER w AS before, epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER w) AS gap FROM first_versions
  WHERE terminal_id IS NOT NULL AND txn_ts IS NOT NULL WINDOW w AS (PARTITION BY terminal_id ORDER BY txn_ts, txn_nr)),
reasons AS (
  SELECT txn_nr, 'double_tap' AS reason, before, gap, NULL AS expected, NULL AS actual FROM taps WHERE gap <= 60000000
  UNION ALL SELECT txn_nr, 'idle_terminal', before, gap, NULL, NULL FROM uses WHERE gap >= 28 * 86400000000
  UNION ALL SELECT txn_nr, 'wrong_balance', NULL, NULL, old_cents - amount_cents, new_cents FROM first_versions
  WHERE new_cents <> old_cents - amount_cents)
SELECT card_id, f.txn_nr, reason, terminal_id, amount_cents, before AS related_txn_nr, gap AS gap_us,
       expected AS expected_cents, actual AS actual_cents
FROM first_versions f JOIN reasons r ON f.txn_nr = r.txn_nr WHERE card_id IS NOT NULL AND amount_cents > 0"""
