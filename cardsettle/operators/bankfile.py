"""The fixed-width bank file: a header, one 119-character record per settlement entry and
a trailer with control totals.

Lines are rendered as a DataFrame of ``(line_no, line)`` (or ``settle_date, line_no,
line`` for many days at once) so that any number of days can be exported in one job; the
text sink writes one ordered file per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsettle.functions.dates import file_date, header_date
from cardsettle.functions.text import bsb_display, left, valid_bsb, zero_padded

# Constant fields of the bank file layout: file prefix, the bank's code and the user's
# identification in the header, the payment description, and the trace account printed
# on every detail record.
FILE_PREFIX = "SETTLE"
BANK_CODE = "WBS"
DESCRIPTION = "S/CARD BUS PAYMENTS"
USER_ID_FIELD = "038759INVOIC"
TRACE_ACCOUNT = "032-797 001006"
TRAILER_LABEL = "7999-999"
DETAIL_WIDTH = 119
HEADER_WIDTH = 74


def bank_file_name(day: Column, prefix: str = FILE_PREFIX) -> Column:
    """``<prefix>_DS_ddMMyyyy.dat``."""
    return F.concat(F.lit(f"{prefix}_DS_"), file_date(day), F.lit(".dat"))


def _checked_account(account: Column) -> Column:
    bad = account.isNull() | (F.char_length(account) == 0) | (F.char_length(account) > 10)
    return F.when(bad, F.raise_error(F.concat(F.lit("account cannot be written to the bank file: "), F.coalesce(account, F.lit("NULL"))))).otherwise(
        account
    )


def _checked_bsb(bsb: Column) -> Column:
    return F.when(~valid_bsb(bsb), F.raise_error(F.concat(F.lit("bsb cannot be written to the bank file: "), F.coalesce(bsb, F.lit("NULL"))))).otherwise(bsb)


def detail_line(entries: DataFrame) -> Column:
    """The 119-character record of one entry; fails instead of cutting an amount, a branch
    code or an account. Only the title is cut to its 32 characters."""
    return F.concat(
        F.lit("1"),
        bsb_display(_checked_bsb(F.col("bsb"))),
        left(_checked_account(F.col("account")), 10),
        F.lpad(F.col("txn_code").cast("string"), 2, "0"),
        zero_padded(F.col("total_cents"), 10, "bank file amount"),
        left(F.col("title"), 32),
        left(F.col("bank_flag"), 3),
        F.lit(" "),
        F.col("lodgement_ref"),
        F.lit(TRACE_ACCOUNT),
        left(F.col("remitter"), 15),
        F.lit(" "),
        F.col("gst_tax"),
    )


def bank_file_details(entries: DataFrame) -> DataFrame:
    """``lodgement_ref, line`` for each entry."""
    return entries.select("lodgement_ref", detail_line(entries).alias("line"))


def _trailer_line(net: Column, credit: Column, debit: Column, n: Column) -> Column:
    return F.concat(
        F.rpad(F.lit(TRAILER_LABEL), 20, " "),
        zero_padded(net, 10, "bank file net total"),
        zero_padded(credit, 10, "bank file credit total"),
        zero_padded(debit, 10, "bank file debit total"),
        F.lit(" " * 18),
        zero_padded(n, 6, "bank file record count"),
    )


def _trailer_totals(entries: DataFrame, keys: list[str]) -> DataFrame:
    grouped = entries.groupBy(*keys) if keys else entries
    return grouped.agg(
        F.coalesce(F.sum("credit_cents"), F.lit(0)).cast("bigint").alias("credit_cents"),
        F.coalesce(F.sum("debit_cents"), F.lit(0)).cast("bigint").alias("debit_cents"),
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
    ).withColumn("net_cents", F.col("credit_cents") - F.col("debit_cents"))


def bank_file_trailer(entries: DataFrame) -> DataFrame:
    """Control totals of one day's entries and the 74-character trailer line."""
    t = _trailer_totals(entries, [])
    return t.select(
        "net_cents",
        "credit_cents",
        "debit_cents",
        "n_records",
        _trailer_line(F.col("net_cents"), F.col("credit_cents"), F.col("debit_cents"), F.col("n_records")).alias("line"),
    )


def header_line(day: Column, file_seq: int) -> Column:
    """The 74-character header of the file for ``day``."""
    if not 0 <= file_seq <= 99:
        raise ValueError("file_seq must fit two digits")
    return F.concat(
        F.lit("0" + " " * 17),
        F.lit(f"{file_seq:02d}{BANK_CODE}" + " " * 7),
        F.lit(DESCRIPTION.ljust(26)),
        F.lit(USER_ID_FIELD),
        header_date(day),
    )


def bank_files_by_day(entries: DataFrame, days: DataFrame, file_seq: int = 1) -> DataFrame:
    """``settle_date, line_no, line`` of the bank file of every day in ``days``.

    Each day gets its header, its entries in ``lodgement_ref`` order and its trailer; a day
    with no entry gets a header and a zero trailer. Numbering is a window per day, which
    holds that day's entries only (one per paid merchant).
    """
    day_keys = days.select("settle_date").distinct()
    details = entries.select(
        "settle_date",
        F.row_number().over(Window.partitionBy("settle_date").orderBy("lodgement_ref")).alias("_pos"),
        detail_line(entries).alias("line"),
    ).withColumn("line_no", (F.col("_pos") + 1).cast("int"))
    totals = day_keys.join(_trailer_totals(entries, ["settle_date"]), "settle_date", "left")
    totals = totals.select(
        "settle_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("net_cents", "credit_cents", "debit_cents", "n_records")],
    )
    trailers = totals.select(
        "settle_date",
        (F.col("n_records") + 2).cast("int").alias("line_no"),
        _trailer_line(F.col("net_cents"), F.col("credit_cents"), F.col("debit_cents"), F.col("n_records")).alias("line"),
    )
    headers = day_keys.select("settle_date", F.lit(1).alias("line_no"), header_line(F.col("settle_date"), file_seq).alias("line"))
    return headers.unionByName(details.select("settle_date", "line_no", "line")).unionByName(trailers)


# Reference SQL (DuckDB) for the bank file of business date 2024-02-15 (file number 1),
# built on the day's entries from ``operators.replay.day_sql``.
def _bank_sql() -> dict[str, str]:
    from cardsettle.operators.replay import day_sql, period_sql

    detail = """'1' || substr(bsb, 1, 3) || '-' || substr(bsb, 4, 3) || rpad(account, 10, ' ')
       || lpad(CAST(txn_code AS VARCHAR), 2, '0') || lpad(CAST(total_cents AS VARCHAR), 10, '0')
       || rpad(coalesce(title, ''), 32, ' ') || rpad(bank_flag, 3, ' ') || ' ' || lodgement_ref
       || '032-797 001006' || rpad(remitter, 15, ' ') || ' ' || gst_tax"""
    trailer_of = """rpad('7999-999', 20, ' ') || lpad(CAST(credit - debit AS VARCHAR), 10, '0')
       || lpad(CAST(credit AS VARCHAR), 10, '0') || lpad(CAST(debit AS VARCHAR), 10, '0')
       || repeat(' ', 18) || lpad(CAST(n AS VARCHAR), 6, '0')"""
    totals = """SELECT CAST(coalesce(sum(credit_cents), 0) AS BIGINT) AS credit,
       CAST(coalesce(sum(debit_cents), 0) AS BIGINT) AS debit, count(*) AS n FROM {src}"""
    header = "'0' || repeat(' ', 17) || '01WBS' || repeat(' ', 7) || rpad('S/CARD BUS PAYMENTS', 26, ' ') || '038759INVOIC'"
    day_lines = f"""
SELECT 1 AS line_no, {header} || strftime(DATE '{{d}}', '%d%m%y') AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY lodgement_ref) + 1 AS INTEGER), {detail} FROM {{src}}
UNION ALL
SELECT CAST(n + 2 AS INTEGER), {trailer_of} FROM ({totals})"""
    by_day = f"""
SELECT settle_date, 1 AS line_no, {header} || strftime(settle_date, '%d%m%y') AS line FROM period_days
UNION ALL
SELECT settle_date, CAST(row_number() OVER (PARTITION BY settle_date ORDER BY lodgement_ref) + 1 AS INTEGER), {detail}
FROM entries
UNION ALL
SELECT settle_date, CAST(n + 2 AS INTEGER), {trailer_of}
FROM (SELECT settle_date, CAST(coalesce(sum(credit_cents), 0) AS BIGINT) AS credit,
             CAST(coalesce(sum(debit_cents), 0) AS BIGINT) AS debit, count(*) AS n
      FROM entries GROUP BY settle_date)"""
    return {
        "details": day_sql(f"SELECT lodgement_ref, {detail} AS line FROM day_entries"),
        "trailer": day_sql(
            f"SELECT credit - debit AS net_cents, credit AS credit_cents, debit AS debit_cents, n AS n_records, {trailer_of} AS line "
            f"FROM ({totals.format(src='day_entries')})"
        ),
        "file": day_sql(day_lines.format(d="2024-02-15", src="day_entries")),
        "re_export": period_sql(
            day_lines.format(d="2024-01-20", src="(SELECT * FROM entries WHERE settle_date = DATE '2024-01-20')")
        ),
        "by_day": period_sql(by_day),
    }


_BANK_SQL = _bank_sql()
BANK_FILE_DETAILS_SQL = _BANK_SQL["details"]
BANK_FILE_TRAILER_SQL = _BANK_SQL["trailer"]
BANK_FILE_SQL = _BANK_SQL["file"]
RE_EXPORT_BANK_FILE_SQL = _BANK_SQL["re_export"]
BANK_FILES_BY_DAY_SQL = _BANK_SQL["by_day"]
