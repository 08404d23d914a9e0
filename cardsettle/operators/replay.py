"""Settle a whole period in one job by replaying the daily carry-forward rule.

Each day a merchant's unpaid balance grows by that day's downloads; when it is strictly
above the minimum the whole balance is paid and reset to zero, otherwise it carries
forward. The reset makes this a fold, not a window sum. The fold runs over one element per
merchant and download day (after a partial aggregation of the transactions), so its input
per merchant is bounded by the number of days in the period, however many transactions a
merchant has. It is a built-in higher-order ``aggregate``, evaluated on the JVM. Totals of a
single day come from the same merchant days, without another look at the transactions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsettle.operators.dimensions import ATTRIBUTED_CTE, attribute_merchants, unique_merchants
from cardsettle.operators.feed import FIRST_VERSIONS_CTES, earliest_download_day, first_versions, visible_on, with_download_day
from cardsettle.operators.settle import (
    balancing_debits,
    credit_entries,
    minimum_payout_cents,
    number_credits,
)
from cardsettle.schemas import FEED_COLUMNS, SETTLEMENT_COLUMNS
from cardsettle.session import materialized, stored
from cardsettle.sources.tables import Tables


def merchant_day_amounts(attributed: DataFrame) -> DataFrame:
    """Sum of non-null amounts per merchant and download day (NULL when all are null), and the transactions in it."""
    return attributed.groupBy("merchant_id", "download_day").agg(F.sum("amount_cents").alias("day_cents"), F.count("*").alias("n_txns"))


#: Days and payments that the fold below handles in one go.
FOLD_DAYS = 64


def carry_forward(day_amounts: DataFrame, minimums: DataFrame) -> DataFrame:
    """The daily rule for all merchants: ``merchant_id, min_cents, settle_date, credit_cents`` of every
    payment, and ``held_cents`` of what is left after the last one in a row without a ``settle_date``.

    ``minimums`` has one ``min_cents``, or several to compare.

    ``held_cents`` is null where only null amounts are left. Merchants with nothing left have no
    such row. The fold returns payments alone and collects them in chunks, so that adding one
    never copies all earlier ones: ten times the days take ten times as long.
    """
    days = F.sort_array(F.collect_list(F.struct("download_day", "day_cents")))
    per_merchant = day_amounts.groupBy("merchant_id").agg(days.alias("days"))
    per_merchant = per_merchant.crossJoin(F.broadcast(minimums))
    out = "array<struct<settle_date:date,credit_cents:bigint,held_cents:bigint,held_days:bigint>>"
    none, nothing, no_cents = F.array().cast(out), F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    start = F.struct(no_cents.alias("balance"), nothing.alias("days"), none.alias("paid"))

    def step(acc: Column, day: Column) -> Column:
        cents = day["day_cents"]
        balance = F.coalesce(acc["balance"] + cents, acc["balance"], cents)
        paid = F.struct(day["download_day"].alias("settle_date"), balance.alias("credit_cents"), no_cents.alias("held_cents"), nothing.alias("held_days"))
        return F.when(
            balance > F.col("min_cents"), F.struct(no_cents.alias("balance"), nothing.alias("days"), F.array_append(acc["paid"], paid).alias("paid"))
        ).otherwise(F.struct(balance.alias("balance"), (acc["days"] + 1).alias("days"), acc["paid"].alias("paid")))

    def fold(acc: Column, chunk: Column) -> Column:
        state = F.struct(acc["balance"].alias("balance"), acc["days"].alias("days"), none.alias("paid"))
        return F.aggregate(F.slice("days", chunk * FOLD_DAYS + 1, FOLD_DAYS), state, step, lambda s: F.struct(
            s["balance"].alias("balance"), s["days"].alias("days"), F.array_append(acc["paid"], s["paid"]).alias("paid")
        ))

    chunks = F.sequence(F.lit(0), ((F.size("days") - 1) / FOLD_DAYS).cast("int"))
    first = F.struct(no_cents.alias("balance"), nothing.alias("days"), F.array().cast(f"array<{out}>").alias("paid"))
    folded = per_merchant.select("merchant_id", "min_cents", F.aggregate(chunks, first, fold).alias("state"))
    held = F.struct(F.lit(None).cast("date").alias("settle_date"), no_cents.alias("credit_cents"), F.col("state.balance").alias("held_cents"), F.col("state.days").alias("held_days"))
    found = folded.select("merchant_id", "min_cents", F.inline(F.array_append(F.flatten("state.paid"), held)))
    return found.filter("settle_date is not null or held_days > 0").drop("held_days")


def payments_of(after: DataFrame, *keys: str) -> DataFrame:
    """The payments in ``carry_forward``'s result: ``merchant_id, settle_date, credit_cents`` and any further keys."""
    return after.filter("settle_date is not null").select("merchant_id", *keys, "settle_date", "credit_cents")


def pay_dates(day_amounts: DataFrame, payments: DataFrame, *keys: str) -> DataFrame:
    """``merchant_id, download_day, settle_date``: when the money of each merchant day is paid, null while it is held.

    Both tables may have further ``keys`` that tell several settlements apart.
    """
    each = ["merchant_id", *keys]
    paying = payments.select(*each, F.col("settle_date").alias("download_day"), F.lit(True).alias("pays"))
    latest_first = Window.partitionBy(*each).orderBy(F.desc("download_day"))
    next_payment = F.last(F.when(F.col("pays"), F.col("download_day")), ignorenulls=True).over(latest_first)
    return day_amounts.join(paying, [*each, "download_day"], "left").select(*each, "download_day", next_payment.alias("settle_date"))


def unpaid_totals(day_amounts: DataFrame, params: DataFrame, merchants: DataFrame, d: dt.date) -> DataFrame:
    """Each merchant's unpaid total when ``d`` is settled, from its takings per download day alone.

    ``merchant_id, title, bsb, account, total_cents``, as ``settle.merchant_totals`` finds from
    the unpaid transactions. What was paid on earlier days is gone; ``d`` itself isn't paid yet.
    """
    known = day_amounts.filter(F.col("download_day") <= F.lit(d))
    after = carry_forward(known, minimum_payout_cents(params))
    # The payment of d is the total before it.
    due = after.filter(F.col("settle_date").isNull() | (F.col("settle_date") == F.lit(d)))
    totals = due.select("merchant_id", F.coalesce("credit_cents", "held_cents").alias("total_cents"))
    return totals.join(unique_merchants(merchants), "merchant_id").select("merchant_id", "title", "bsb", "account", "total_cents")


def period_days(first: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Every calendar day from the first download day to ``through`` or the last one (``settle_date``)."""
    last = F.max("download_day") if through is None else F.lit(through)
    bounds = first.agg(F.min("download_day").alias("lo"), last.alias("hi")).filter("lo <= hi")
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("settle_date")).filter(
        F.col("settle_date").isNotNull()
    )


@dataclass(frozen=True)
class SettledPeriod:
    """Everything that settling every day of the period produces, as lazy DataFrames.

    ``first``: first versions with ``download_day``; ``attributed``: those with an owner;
    ``payments``: merchant, day and amount paid; ``credits`` and ``debits``: settlement
    entries; ``paid``: the attributed transactions that are paid, with ``lodgement_ref`` and
    ``settle_date``; ``stamps``: ``txn_nr, lodgement_ref, settle_date, amount_cents`` of these.
    """

    first: DataFrame
    attributed: DataFrame
    days: DataFrame
    payments: DataFrame
    credits: DataFrame
    debits: DataFrame
    paid: DataFrame

    @property
    def stamps(self) -> DataFrame:
        return self.paid.select("txn_nr", "lodgement_ref", "settle_date", "amount_cents")

    @property
    def entries(self) -> DataFrame:
        return self.credits.select(*SETTLEMENT_COLUMNS).unionByName(self.debits.select(*SETTLEMENT_COLUMNS))

    def staged_on(self, d: dt.date) -> DataFrame:
        """The staged table after the ingest of ``d``: first versions downloaded by ``d``,
        with the references stamped before ``d``."""
        stamps = self.stamps.filter(F.col("settle_date") < F.lit(d)).select("txn_nr", "lodgement_ref")
        staged = self.first.filter(F.col("download_day") <= F.lit(d)).select(*FEED_COLUMNS)
        return staged.join(stamps, "txn_nr", "left")

    def unsettled_on(self, d: dt.date) -> DataFrame:
        """Staged transactions with no reference when ``d`` is settled."""
        return self.staged_on(d).filter(F.col("lodgement_ref").isNull()).select(*FEED_COLUMNS)


def settle_period(
    tables: Tables, first: DataFrame | None = None, through: dt.date | None = None, days: DataFrame | None = None
) -> SettledPeriod:
    """Settle every day from the first download day to ``through`` (or the last one) in one job.

    ``days`` (``settle_date``) names the days with a debit if they are not all of the calendar's.

    ``first`` (first versions with ``download_day``) is derived from the feed unless given,
    for instance as staged rows read back from the store. The first versions feed several
    results, so they are written once as Parquet, of which each result reads the columns it
    needs. So are the merchant days and what was paid; these have a row per merchant and day at most.
    """
    if first is None:
        feed = tables.feed if through is None else visible_on(tables.feed, through)
        first = stored(with_download_day(first_versions(feed), earliest_download_day(tables.feed)), "first-versions")
    attributed = attribute_merchants(first, tables.terminals, tables.merchants)
    day_amounts = stored(merchant_day_amounts(attributed), "merchant-days")
    payments = materialized(payments_of(carry_forward(day_amounts, minimum_payout_cents(tables.params))))
    details = unique_merchants(tables.merchants)
    payable = payments.join(details, "merchant_id").select(
        "merchant_id", "title", "bsb", "account", F.col("credit_cents").alias("total_cents"), "settle_date"
    )
    numbered = materialized(number_credits(payable))
    credits = credit_entries(numbered)
    days = period_days(first, through) if days is None else days
    debits = balancing_debits(credits, tables.organisation, days)
    refs = pay_dates(day_amounts, payments).join(
        numbered.select("merchant_id", "settle_date", "lodgement_ref"), ["merchant_id", "settle_date"]
    )
    return SettledPeriod(first, attributed, days, payments, credits, debits, attributed.join(refs, ["merchant_id", "download_day"]))


def transaction_lodgements(period: SettledPeriod) -> DataFrame:
    """Every first version with the reference that paid it and its date, NULL if unpaid."""
    return period.first.select("txn_nr").join(period.stamps.drop("amount_cents"), "txn_nr", "left")


# Reference SQL (DuckDB) for settling the period: the carry-forward rule as a recursive
# query over each merchant's download days, then numbering, debits and stamps. It is an
# independent statement of the rule used to check the fold above.
CALENDAR_DAYS_CTE = """
period_days AS (
  SELECT CAST(unnest(generate_series(min(download_day), max(download_day), INTERVAL 1 DAY)) AS DATE) AS settle_date
  FROM first_days)"""


MINIMUM_PAYOUT_CENTS_SQL = """
SELECT CAST(CAST(param_value AS DECIMAL(20, 2)) * 100 AS BIGINT) AS min_cents
FROM settle_params WHERE param_id = 'DMIN'"""


def _period_ctes(
    first: str = FIRST_VERSIONS_CTES, attributed: str = ATTRIBUTED_CTE, days: str = CALENDAR_DAYS_CTE, minimum: str = MINIMUM_PAYOUT_CENTS_SQL
) -> str:
    return f"""
{first}, {attributed},
minimum AS ({minimum}),
merchant_days AS (
  SELECT merchant_id, download_day, CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS cents,
         row_number() OVER (PARTITION BY merchant_id ORDER BY download_day) AS i
  FROM attributed GROUP BY merchant_id, download_day),
fold AS (
  SELECT merchant_id, i, download_day, cents AS balance, cents > (SELECT min_cents FROM minimum) AS paid
  FROM merchant_days WHERE i = 1
  UNION ALL
  SELECT d.merchant_id, d.i, d.download_day,
         CASE WHEN f.paid THEN 0 ELSE f.balance END + d.cents,
         CASE WHEN f.paid THEN 0 ELSE f.balance END + d.cents > (SELECT min_cents FROM minimum)
  FROM fold f JOIN merchant_days d ON d.merchant_id = f.merchant_id AND d.i = f.i + 1),
payments AS (
  SELECT merchant_id, download_day AS settle_date, CAST(balance AS BIGINT) AS credit_cents FROM fold WHERE paid),
numbered AS (
  SELECT p.*, strftime(p.settle_date, '%Y%m%d')
           || lpad(CAST(row_number() OVER (PARTITION BY p.settle_date ORDER BY p.merchant_id) AS VARCHAR), 7, '0') AS lodgement_ref
  FROM payments p),
{days},
credits AS (
  SELECT n.lodgement_ref, 1 AS record_type, m.bsb, m.account, 50 AS txn_code, n.credit_cents,
         CAST(NULL AS BIGINT) AS debit_cents, n.credit_cents AS total_cents, n.merchant_id,
         substr(m.last_name, 1, 32) AS title, 'F' AS bank_flag, 'SMARTCARD TRANS' AS remitter,
         '00000000' AS gst_tax, n.settle_date
  FROM numbered n JOIN merchants m ON n.merchant_id = m.merchant_id),
debits AS (
  SELECT strftime(d.settle_date, '%Y%m%d') || lpad(CAST(count(c.lodgement_ref) + 1 AS VARCHAR), 7, '0') AS lodgement_ref,
         1 AS record_type, o.bsb, o.account, 12 AS txn_code, CAST(NULL AS BIGINT) AS credit_cents,
         CAST(coalesce(sum(c.credit_cents), 0) AS BIGINT) AS debit_cents,
         CAST(coalesce(sum(c.credit_cents), 0) AS BIGINT) AS total_cents,
         CAST(NULL AS BIGINT) AS merchant_id, o.title, 'N' AS bank_flag, 'SMARTCARD TRANS' AS remitter,
         '00000000' AS gst_tax, d.settle_date
  FROM period_days d LEFT JOIN credits c ON c.settle_date = d.settle_date CROSS JOIN organisation o
  GROUP BY d.settle_date, o.bsb, o.account, o.title),
entries AS (SELECT * FROM credits UNION ALL SELECT * FROM debits),
paid_on AS (
  SELECT a.txn_nr, a.merchant_id, min(p.settle_date) AS settle_date
  FROM attributed a JOIN payments p ON p.merchant_id = a.merchant_id AND p.settle_date >= a.download_day
  GROUP BY a.txn_nr, a.merchant_id),
stamps AS (
  SELECT po.txn_nr, n.lodgement_ref, po.settle_date
  FROM paid_on po JOIN numbered n ON n.merchant_id = po.merchant_id AND n.settle_date = po.settle_date)"""


def _day_ctes(d: str) -> str:
    """The state when day ``d`` (ISO text) is settled, as further CTEs."""
    return f"""
staged_on AS (
  SELECT fd.txn_nr, fd.download_ts, fd.terminal_id, fd.card_id, fd.txn_ts, fd.old_cents, fd.amount_cents,
         fd.new_cents, fd.status, fd.error_code, s.lodgement_ref
  FROM first_days fd LEFT JOIN (SELECT * FROM stamps WHERE settle_date < DATE '{d}') s ON fd.txn_nr = s.txn_nr
  WHERE fd.download_day <= DATE '{d}'),
unpaid AS (
  SELECT a.* FROM attributed a JOIN staged_on s ON a.txn_nr = s.txn_nr WHERE s.lodgement_ref IS NULL),
day_totals AS (
  SELECT merchant_id, title, bsb, account, CAST(sum(amount_cents) AS BIGINT) AS total_cents
  FROM unpaid GROUP BY merchant_id, title, bsb, account),
day_payable AS (SELECT * FROM day_totals WHERE total_cents > (SELECT min_cents FROM minimum)),
day_numbered AS (
  SELECT *, strftime(DATE '{d}', '%Y%m%d')
            || lpad(CAST(row_number() OVER (ORDER BY merchant_id) AS VARCHAR), 7, '0') AS lodgement_ref
  FROM day_payable),
day_credits AS (
  SELECT lodgement_ref, 1 AS record_type, bsb, account, 50 AS txn_code, total_cents AS credit_cents,
         CAST(NULL AS BIGINT) AS debit_cents, total_cents, merchant_id, title, 'F' AS bank_flag,
         'SMARTCARD TRANS' AS remitter, '00000000' AS gst_tax, DATE '{d}' AS settle_date
  FROM day_numbered),
day_debit AS (
  SELECT strftime(DATE '{d}', '%Y%m%d') || lpad(CAST((SELECT count(*) FROM day_credits) + 1 AS VARCHAR), 7, '0') AS lodgement_ref,
         1 AS record_type, o.bsb, o.account, 12 AS txn_code, CAST(NULL AS BIGINT) AS credit_cents,
         CAST(coalesce((SELECT sum(credit_cents) FROM day_credits), 0) AS BIGINT) AS debit_cents,
         CAST(coalesce((SELECT sum(credit_cents) FROM day_credits), 0) AS BIGINT) AS total_cents,
         CAST(NULL AS BIGINT) AS merchant_id, o.title, 'N' AS bank_flag, 'SMARTCARD TRANS' AS remitter,
         '00000000' AS gst_tax, DATE '{d}' AS settle_date
  FROM organisation o),
day_entries AS (SELECT * FROM day_credits UNION ALL SELECT * FROM day_debit)"""


def period_sql(select: str, **ctes: str) -> str:
    """A query over the settled period's CTEs (``first_days``, ``attributed``, ``payments``,
    ``numbered``, ``entries``, ``stamps``, ...); ``ctes`` replace the first versions, owners, days or minimum."""
    return f"WITH RECURSIVE {_period_ctes(**ctes)}\n{select}"


def day_sql(select: str, d: str = "2024-02-15") -> str:
    """A query over the state when ``d`` is settled (``staged_on``, ``unpaid``, ``day_totals``,
    ``day_payable``, ``day_numbered``, ``day_credits``, ``day_debit``, ``day_entries``)."""
    return f"WITH RECURSIVE {_period_ctes()}, {_day_ctes(d)}\n{select}"


ENTRY_COLUMNS_SQL = (
    "lodgement_ref, record_type, bsb, account, txn_code, credit_cents, debit_cents, total_cents, "
    "merchant_id, title, bank_flag, remitter, gst_tax, settle_date"
)
FEED_COLS = "txn_nr, download_ts, terminal_id, card_id, txn_ts, old_cents, amount_cents, new_cents, status, error_code"

SETTLEMENT_REPLAY_SQL = period_sql("SELECT merchant_id, settle_date, credit_cents FROM payments")
BACKFILL_SETTLEMENTS_SQL = period_sql(f"SELECT {ENTRY_COLUMNS_SQL} FROM entries")
# Every first version waits for the next day with a successful run.
CATCH_UP_SETTLEMENT_SQL = period_sql(
    f"SELECT {ENTRY_COLUMNS_SQL} FROM entries",
    first=f"""{FIRST_VERSIONS_CTES.replace("first_days AS", "dated AS")},
run_days AS (SELECT DISTINCT business_date AS run_day FROM run_events WHERE outcome = 'Success'),
first_days AS (
  SELECT * REPLACE ((SELECT min(run_day) FROM run_days WHERE run_day >= d.download_day) AS download_day)
  FROM dated d WHERE d.download_day <= (SELECT max(run_day) FROM run_days))""",
    days="period_days AS (SELECT run_day AS settle_date FROM run_days)",
)
TRANSACTION_LODGEMENTS_SQL = period_sql(
    "SELECT f.txn_nr, s.lodgement_ref, s.settle_date FROM first_days f LEFT JOIN stamps s ON f.txn_nr = s.txn_nr"
)
SETTLEMENTS_ON_DATE_SQL = period_sql(f"SELECT {ENTRY_COLUMNS_SQL} FROM entries WHERE settle_date = DATE '2024-01-20'")
STAGE_TRANSACTIONS_SQL = day_sql(f"SELECT {FEED_COLS}, lodgement_ref FROM staged_on")
UNSETTLED_TRANSACTIONS_SQL = day_sql(f"SELECT {FEED_COLS} FROM staged_on WHERE lodgement_ref IS NULL")
MERCHANT_TOTALS_SQL = day_sql("SELECT merchant_id, title, bsb, account, total_cents FROM day_totals")
PAYABLE_MERCHANTS_SQL = day_sql("SELECT merchant_id, title, bsb, account, total_cents FROM day_payable")
HELD_BALANCES_SQL = day_sql(
    "SELECT merchant_id, title, bsb, account, total_cents FROM day_totals "
    "WHERE total_cents IS NULL OR total_cents <= (SELECT min_cents FROM minimum)"
)
ASSIGN_LODGEMENT_REFS_SQL = day_sql("SELECT merchant_id, title, bsb, account, total_cents, lodgement_ref FROM day_numbered")
CREDIT_ENTRIES_SQL = day_sql(f"SELECT {ENTRY_COLUMNS_SQL} FROM day_credits")
BALANCING_DEBIT_SQL = day_sql(f"SELECT {ENTRY_COLUMNS_SQL} FROM day_debit")
DAILY_SETTLEMENT_SQL = day_sql(f"SELECT {ENTRY_COLUMNS_SQL} FROM day_entries")
STAMP_TRANSACTIONS_SQL = day_sql(
    "SELECT u.txn_nr, c.lodgement_ref FROM unpaid u JOIN day_credits c ON u.merchant_id = c.merchant_id"
)
