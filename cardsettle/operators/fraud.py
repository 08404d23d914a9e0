"""Card-level screening: balance breaks, top-ups, double taps, velocity and anomaly scores.

None of these blocks payment; they produce review lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsettle.functions.dates import day_of, month_of, wall_clock
from cardsettle.operators.components import connected_components
from cardsettle.operators.sequence import count_following, micros, with_previous
from cardsettle.session import stored

ARITHMETIC = "arithmetic"
CONTINUITY = "continuity"


def arithmetic_breaks(first: DataFrame) -> DataFrame:
    """Rows whose new balance is not the old balance minus the amount (all three known)."""
    expected = F.col("old_cents") - F.col("amount_cents")
    known = F.col("old_cents").isNotNull() & F.col("amount_cents").isNotNull() & F.col("new_cents").isNotNull()
    return first.filter(known & (F.col("new_cents") != expected)).withColumn("expected_cents", expected).withColumn(
        "actual_cents", F.col("new_cents")
    )


def _card_sequence(first: DataFrame) -> DataFrame:
    rows = first.filter(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull())
    return with_previous(rows, ["card_id"], "txn_ts", "txn_nr", ["new_cents"])


def amount_findings(first: DataFrame) -> DataFrame:
    """Rows of the review list for balances that do not add up within a transaction."""
    return arithmetic_breaks(first).select("txn_nr", "card_id", F.lit(ARITHMETIC).alias("rule"), "expected_cents", "actual_cents")


def sequence_findings(first: DataFrame) -> DataFrame:
    """Rows of the review list for balances that differ from what the card's previous transaction left."""
    seq = _card_sequence(first.select("txn_nr", "card_id", "txn_ts", "old_cents", "new_cents"))
    broken = seq.filter(F.col("old_cents").isNotNull() & F.col("prev_new_cents").isNotNull() & (F.col("old_cents") != F.col("prev_new_cents")))
    return broken.select(
        "txn_nr", "card_id", F.lit(CONTINUITY).alias("rule"), F.col("prev_new_cents").alias("expected_cents"), F.col("old_cents").alias("actual_cents")
    )


def fraud_report(first: DataFrame) -> DataFrame:
    """``txn_nr, card_id, rule, expected_cents, actual_cents``: one row per broken rule."""
    return amount_findings(first).unionByName(sequence_findings(first))


def inferred_topups(first: DataFrame) -> DataFrame:
    """Money loaded outside the feed per card and month: positive jumps between a card's
    previous new balance and its next old balance."""
    seq = _card_sequence(first.select("txn_nr", "card_id", "txn_ts", "old_cents", "new_cents"))
    gap = F.col("old_cents") - F.col("prev_new_cents")
    ups = seq.filter(gap > 0).select("card_id", month_of("txn_ts").alias("month"), gap.alias("gap"))
    return ups.groupBy("card_id", "month").agg(F.count(F.lit(1)).alias("n_topups"), F.sum("gap").alias("topup_cents"))


def double_taps(first: DataFrame, window_seconds: int = 60) -> DataFrame:
    """A card paying the same amount at the same terminal again within ``window_seconds``."""
    keys = ["card_id", "terminal_id", "amount_cents"]
    rows = first.filter(F.col("card_id").isNotNull() & F.col("terminal_id").isNotNull() & F.col("txn_ts").isNotNull() & F.col("amount_cents").isNotNull())
    seq = with_previous(rows.select("txn_nr", *keys, "txn_ts"), keys, "txn_ts", "txn_nr", ["txn_nr"])
    gap = (micros("txn_ts") - micros("prev_txn_ts")).cast("bigint")
    taps = seq.filter(F.col("prev_txn_ts").isNotNull()).withColumn("gap_us", gap).filter(F.col("gap_us") <= F.lit(window_seconds * 1_000_000))
    return taps.select("txn_nr", F.col("prev_txn_nr").alias("previous_txn_nr"), *keys, "gap_us")


def card_velocity(first: DataFrame, span_minutes: int = 10, threshold: int = 6) -> DataFrame:
    """Rows starting a run of ``threshold`` or more payments of one card within ``span_minutes``."""
    rows = first.filter(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull()).select("txn_nr", "card_id", "txn_ts")
    counted = count_following(rows, ["card_id"], "txn_ts", span_minutes * 60 * 1_000_000)
    return counted.filter(F.col("n_following") >= threshold).select(
        "txn_nr", "card_id", F.col("txn_ts").alias("window_start"), F.col("n_following").cast("bigint").alias("n_txns")
    )


def card_balance_as_of(first: DataFrame, at: dt.datetime) -> DataFrame:
    """Each card's last known balance before ``at``: its latest transaction by time, ties to
    the larger ``txn_nr``. One aggregation with partial aggregation per card."""
    rows = first.filter(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull() & (F.col("txn_ts") < wall_clock(at)))
    last = rows.groupBy("card_id").agg(F.max_by(F.struct("txn_nr", "txn_ts", "new_cents"), F.struct("txn_ts", "txn_nr")).alias("r"))
    return last.select("card_id", "r.txn_nr", "r.txn_ts", F.col("r.new_cents").alias("balance_cents"))


def card_float_daily(first: DataFrame) -> DataFrame:
    """``day, n_cards, float_cents``: cards in use so far and the money on them at each day's end.

    Each card is first reduced to its last balance per day of use, so both the step to its
    next balance and the running sums over days see a few rows only, however busy a card is.
    A null balance counts as no money; days without transactions keep the last day's values.
    """
    rows = first.filter("card_id is not null and txn_ts is not null").select("card_id", "txn_ts", "txn_nr", "new_cents", day_of("txn_ts").alias("day"))
    ends = rows.groupBy("card_id", "day").agg(F.max(F.struct("txn_ts", "txn_nr", "new_cents")).alias("last"))
    ends = ends.select("card_id", "day", F.coalesce("last.new_cents", F.lit(0)).alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("card_id").orderBy("day"))
    changes = ends.select("day", before.isNull().cast("int").alias("new_card"), (F.col("balance") - F.coalesce(before, F.lit(0))).alias("change"))
    per_day = changes.groupBy("day").agg(F.sum("new_card").alias("new_cards"), F.sum("change").alias("change"))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).filter("lo is not null")
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    return calendar.join(per_day, "day", "left").select(
        "day", F.sum("new_cards").over(so_far).alias("n_cards"), F.sum("change").over(so_far).alias("float_cents")
    )


def fraud_cases(first: DataFrame) -> DataFrame:
    """Transactions with broken balance arithmetic, grouped into cases that share cards or terminals.

    ``txn_nr, case_id, card_id, terminal_id, difference_cents``. Each transaction links to the
    smallest number on its card and at its terminal, which joins the same ones as all pairs
    would; a case is what these links connect, named by its smallest number.
    """
    broken = stored(arithmetic_breaks(first).select("txn_nr", "card_id", "terminal_id", "expected_cents", "new_cents"), "balance-breaks")

    def links(key: str) -> DataFrame:
        least = broken.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("txn_nr").alias("b"))
        return broken.join(least, key).select(F.col("txn_nr").alias("a"), "b")

    cases = connected_components(links("card_id").union(links("terminal_id")))
    return broken.join(cases, broken["txn_nr"] == cases["node"], "left").select(
        "txn_nr", F.coalesce("root", "txn_nr").alias("case_id"), "card_id", "terminal_id",
        (F.col("new_cents") - F.col("expected_cents")).alias("difference_cents"),
    )


#: Each card and terminal is judged as if it had also had this many usual payments.
PRIOR_ROWS = 5


def anomaly_scores(first: DataFrame, terminals: DataFrame) -> DataFrame:
    """Score every transaction for review.

    The model is learned from the data: the mean and spread of amounts per card and per
    terminal, and how often each hour of day is used at the terminal's type. A payment
    scores high when its amount is far from what the card and the terminal usually see,
    when it falls in an hour its terminal type rarely sees, or when it breaks the card's
    balance arithmetic. Cards and terminals with few payments are judged mostly by what is
    usual overall. ``score`` is in [0, 1); an unknown amount adds nothing to it.
    """
    from cardsettle.operators.dimensions import normalised_type, unique_terminals

    rows = first.select("txn_nr", "card_id", "terminal_id", "txn_ts", "old_cents", "amount_cents", "new_cents")

    amount = F.col("amount_cents").cast("double")
    overall = rows.agg(F.avg(amount).alias("all_mean"), F.avg(amount * amount).alias("all_square"))

    def stats(key: str, prefix: str) -> DataFrame:
        """Mean and deviation of a key's amounts together with ``PRIOR_ROWS`` usual ones."""
        sums = rows.filter(F.col(key).isNotNull() & F.col("amount_cents").isNotNull()).groupBy(key).agg(
            F.sum(amount).alias("s"), F.sum(amount * amount).alias("q"), F.count(F.lit(1)).alias("n")
        )
        n = F.col("n") + PRIOR_ROWS
        mean = (F.col("s") + PRIOR_ROWS * F.col("all_mean")) / n
        square = (F.col("q") + PRIOR_ROWS * F.col("all_square")) / n
        return sums.crossJoin(F.broadcast(overall)).select(
            key, mean.alias(f"{prefix}_mean"), F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias(f"{prefix}_sd")
        )

    types = unique_terminals(terminals).select("terminal_id", normalised_type(F.col("terminal_type")).alias("terminal_type"))
    typed = rows.join(types, "terminal_id", "left").withColumn("hour", F.hour("txn_ts"))
    hours = typed.filter(F.col("hour").isNotNull()).groupBy("terminal_type", "hour").agg(F.count(F.lit(1)).alias("_h"))
    hours = hours.withColumn("hour_share", F.col("_h") / F.sum("_h").over(Window.partitionBy("terminal_type")))
    scored = (
        typed.join(stats("card_id", "card"), "card_id", "left")
        .join(stats("terminal_id", "term"), "terminal_id", "left")
        .join(hours.select("terminal_type", "hour", "hour_share"), ["terminal_type", "hour"], "left")
    )

    def z(prefix: str):
        sd = F.col(f"{prefix}_sd")
        return F.coalesce(F.when(sd > 0, F.abs(F.col("amount_cents") - F.col(f"{prefix}_mean")) / sd), F.lit(0.0))

    broken = (
        F.col("old_cents").isNotNull()
        & F.col("amount_cents").isNotNull()
        & F.col("new_cents").isNotNull()
        & (F.col("new_cents") != F.col("old_cents") - F.col("amount_cents"))
    )
    rare_hour = F.when(F.col("hour_share").isNotNull(), F.greatest(F.lit(0.0), F.log10(F.lit(0.01) / F.col("hour_share")))).otherwise(F.lit(0.0))
    raw = z("card") * 0.5 + z("term") * 0.5 + rare_hour + F.when(broken, F.lit(3.0)).otherwise(F.lit(0.0))
    return scored.select(
        "txn_nr",
        "card_id",
        "terminal_id",
        "amount_cents",
        z("card").alias("card_z"),
        z("term").alias("terminal_z"),
        broken.alias("balance_break"),
        (F.lit(1.0) - F.exp(-raw / 3.0)).alias("score"),
    )



# Reference SQL (DuckDB) for card screening, written with plain per-card windows as a
# brute-force statement of each rule.
def _fraud_sql() -> dict[str, str]:
    from cardsettle.operators.feed import FIRST_VERSIONS_CTES

    seq = f"""WITH {FIRST_VERSIONS_CTES},
seq AS (
  SELECT *, lag(new_cents) OVER (PARTITION BY card_id ORDER BY txn_ts, txn_nr) AS prev_new
  FROM first_versions WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL)"""
    return {
        "report": f"""{seq}
SELECT txn_nr, card_id, 'arithmetic' AS rule, old_cents - amount_cents AS expected_cents, new_cents AS actual_cents
FROM first_versions WHERE new_cents <> old_cents - amount_cents
UNION ALL
SELECT txn_nr, card_id, 'continuity', prev_new, old_cents FROM seq WHERE old_cents <> prev_new""",
        "topups": f"""{seq}
SELECT card_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month, count(*) AS n_topups,
       CAST(sum(old_cents - prev_new) AS BIGINT) AS topup_cents
FROM seq WHERE old_cents - prev_new > 0 GROUP BY 1, 2""",
        "taps": f"""WITH {FIRST_VERSIONS_CTES},
g AS (
  SELECT txn_nr, card_id, terminal_id, amount_cents, txn_ts,
         lag(txn_nr) OVER w AS prev_nr, lag(txn_ts) OVER w AS prev_ts
  FROM first_versions
  WHERE card_id IS NOT NULL AND terminal_id IS NOT NULL AND txn_ts IS NOT NULL AND amount_cents IS NOT NULL
  WINDOW w AS (PARTITION BY card_id, terminal_id, amount_cents ORDER BY txn_ts, txn_nr))
SELECT txn_nr, prev_nr AS previous_txn_nr, card_id, terminal_id, amount_cents,
       CAST(epoch_us(txn_ts) - epoch_us(prev_ts) AS BIGINT) AS gap_us
FROM g WHERE prev_ts IS NOT NULL AND epoch_us(txn_ts) - epoch_us(prev_ts) <= 60000000""",
        "balance": f"""WITH {FIRST_VERSIONS_CTES},
r AS (
  SELECT card_id, txn_nr, txn_ts, new_cents,
         row_number() OVER (PARTITION BY card_id ORDER BY txn_ts DESC, txn_nr DESC) AS k
  FROM first_versions WHERE card_id IS NOT NULL AND txn_ts < TIMESTAMP '2024-02-15 00:00:00')
SELECT card_id, txn_nr, txn_ts, new_cents AS balance_cents FROM r WHERE k = 1""",
        "float": f"""WITH {FIRST_VERSIONS_CTES},
used AS (SELECT * FROM first_versions WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(txn_ts AS DATE)), max(CAST(txn_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM used),
balances AS (
  SELECT d.day, u.card_id, u.new_cents FROM days d JOIN used u ON CAST(u.txn_ts AS DATE) <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, u.card_id ORDER BY u.txn_ts DESC, u.txn_nr DESC) = 1)
SELECT day, count(*) AS n_cards, CAST(coalesce(sum(new_cents), 0) AS BIGINT) AS float_cents FROM balances GROUP BY day""",
        "cases": f"""WITH RECURSIVE {FIRST_VERSIONS_CTES},
broken AS (SELECT * FROM first_versions WHERE new_cents <> old_cents - amount_cents),
reached AS (
  SELECT txn_nr, txn_nr AS other FROM broken
  UNION
  SELECT r.txn_nr, b.txn_nr FROM reached r JOIN broken a ON a.txn_nr = r.other
  JOIN broken b ON b.card_id = a.card_id OR b.terminal_id = a.terminal_id)
SELECT b.txn_nr, min(r.other) AS case_id, b.card_id, b.terminal_id,
       b.new_cents - (b.old_cents - b.amount_cents) AS difference_cents
FROM broken b JOIN reached r ON r.txn_nr = b.txn_nr GROUP BY ALL""",
        "velocity": f"""WITH {FIRST_VERSIONS_CTES},
c AS (
  SELECT txn_nr, card_id, txn_ts,
         count(*) OVER (PARTITION BY card_id ORDER BY txn_ts
                        RANGE BETWEEN CURRENT ROW AND INTERVAL '599999 microseconds' + INTERVAL '9 minutes' FOLLOWING) AS n
  FROM first_versions WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL)
SELECT txn_nr, card_id, txn_ts AS window_start, n AS n_txns FROM c WHERE n >= 6""",
        "breaks": f"""WITH {FIRST_VERSIONS_CTES}
SELECT txn_nr, card_id, terminal_id, download_ts, old_cents - amount_cents AS expected_cents, new_cents AS actual_cents
FROM first_versions WHERE new_cents <> old_cents - amount_cents""",
    }


def _report_changes_sql(day: str) -> str:
    """What the transactions downloaded on ``day`` change in the report over all rows so far."""
    from cardsettle.operators.feed import FIRST_VERSIONS_CTES

    def report(name: str, days: str) -> str:
        return f"""{name}_seq AS (
  SELECT *, lag(new_cents) OVER (PARTITION BY card_id ORDER BY txn_ts, txn_nr) AS prev_new
  FROM first_days WHERE {days} AND card_id IS NOT NULL AND txn_ts IS NOT NULL),
{name} AS (
  SELECT txn_nr, card_id, 'arithmetic' AS rule, old_cents - amount_cents AS expected_cents, new_cents AS actual_cents
  FROM first_days WHERE {days} AND new_cents <> old_cents - amount_cents
  UNION ALL SELECT txn_nr, card_id, 'continuity', prev_new, old_cents FROM {name}_seq WHERE old_cents <> prev_new)"""

    return f"""WITH {FIRST_VERSIONS_CTES},
{report("earlier", f"download_day < DATE '{day}'")},
{report("later", f"download_day <= DATE '{day}'")}
SELECT *, 1 AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL SELECT *, -1 FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)"""


FRAUD_REPORT_CHANGES_SQL = _report_changes_sql("2024-02-15")
_FRAUD_SQL = _fraud_sql()
CARD_FLOAT_DAILY_SQL = _FRAUD_SQL["float"]
FRAUD_CASES_SQL = _FRAUD_SQL["cases"]
FRAUD_REPORT_SQL = _FRAUD_SQL["report"]
INFERRED_TOPUPS_SQL = _FRAUD_SQL["topups"]
DOUBLE_TAPS_SQL = _FRAUD_SQL["taps"]
CARD_BALANCE_AS_OF_SQL = _FRAUD_SQL["balance"]
CARD_VELOCITY_ALERTS_SQL = _FRAUD_SQL["velocity"]
BALANCE_BREAKS_SQL = _FRAUD_SQL["breaks"]
