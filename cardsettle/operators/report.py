"""The daily banking summary: a one-page text report of a settled day's entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsettle.functions.checks import fail_if
from cardsettle.functions.dates import report_date
from cardsettle.functions.text import bsb_display, centred, dollars, left, right
from cardsettle.operators.bankfile import FILE_PREFIX, bank_file_name

# Report titles, column headings and the closing line of the summary report.
TITLE = "SMARTCARD SETTLEMENT SYSTEM"
SUBTITLE = "DAILY DESKBANK SUMMARY"
END_LINE = "***** End of Report *****"
HEADINGS = "Merchant ID".ljust(13) + "Merchant Name".ljust(35) + "Account Number".ljust(20) + "Debit".ljust(6) + "Credit".rjust(10)
RULE = "-" * 10 + " " + "-" * 34 + "  " + "-" * 17 + " " + "-" * 10 + "   " + "-" * 9
TOTAL_RULE = ("-" * 27).rjust(88)


def summary_row_line() -> F.Column:
    """An 86-character line: merchant L12, title L35, branch and account L17, debit R11,
    credit R11; amounts as dollars with two decimals, blanks when NULL."""
    return F.concat(
        left(F.col("merchant_id"), 12),
        left(F.col("title"), 35),
        left(F.concat(bsb_display(F.col("bsb")), F.coalesce(F.col("account"), F.lit(""))), 17),
        right(dollars(F.col("debit_cents")), 11),
        right(dollars(F.col("credit_cents")), 11),
    )


def summary_rows(entries: DataFrame) -> DataFrame:
    """``lodgement_ref, line`` for each entry."""
    return entries.select("lodgement_ref", summary_row_line().alias("line"))


def summary_total(entries: DataFrame) -> DataFrame:
    """Debits and credits summed separately and the balance line; fails unless the day has
    exactly one debit entry (an unsettled day has none)."""
    agg = entries.agg(
        F.coalesce(F.sum("debit_cents"), F.lit(0)).cast("bigint").alias("debit_cents"),
        F.coalesce(F.sum("credit_cents"), F.lit(0)).cast("bigint").alias("credit_cents"),
        F.count("debit_cents").alias("_n_debits"),
    )
    agg = fail_if(agg, F.col("_n_debits") != 1, F.concat(F.lit("summary needs exactly one debit entry, found "), F.col("_n_debits").cast("string")))
    line = F.concat(F.lit("BALANCE TOTAL"), right(dollars(F.col("debit_cents")), 62), right(dollars(F.col("credit_cents")), 11))
    return agg.select("debit_cents", "credit_cents", line.alias("line"))


def banking_summary(entries: DataFrame, day, dispatch_date=None, prefix: str = FILE_PREFIX) -> DataFrame:
    """``line_no, line`` of the summary report of one settled day (``entries`` holds that
    day's entries only): titles, one row per entry in ``lodgement_ref`` order, the balance
    total and the footer naming the bank file."""
    spark = entries.sparkSession
    day_col = F.lit(day)
    dispatch = F.lit(dispatch_date if dispatch_date is not None else day)
    head = [
        centred(TITLE),
        centred(SUBTITLE),
        F.concat(F.lit("Date "), report_date(day_col), F.lit("Page 1".rjust(69))),
        F.lit(" "),
        F.lit(HEADINGS),
        F.lit(RULE),
    ]
    one = spark.range(1)
    header = one.select(F.inline(F.array(*[F.struct(F.lit(i + 1).alias("line_no"), c.alias("line")) for i, c in enumerate(head)])))
    rows = entries.select(
        (F.row_number().over(Window.orderBy("lodgement_ref")) + len(head)).cast("int").alias("line_no"), summary_row_line().alias("line")
    )
    n = entries.agg(F.count(F.lit(1)).alias("n"))
    total = summary_total(entries).crossJoin(n)
    tail = [
        F.lit(TOTAL_RULE),
        F.col("line"),
        F.lit(" "),
        F.lit(" "),
        F.concat(F.lit("Deskbank file Name : <"), bank_file_name(day_col, prefix), F.lit("> ")),
        F.concat(F.lit("Dispatch Date      : "), report_date(dispatch, " ")),
        centred(END_LINE),
    ]
    footer = total.select(
        F.inline(F.array(*[F.struct((F.col("n") + len(head) + i + 1).cast("int").alias("line_no"), c.alias("line")) for i, c in enumerate(tail)]))
    )
    return header.select(F.col("line_no").cast("int"), "line").unionByName(rows).unionByName(footer)


# Reference SQL (DuckDB) for the summary lines of business date 2024-02-15.
def _report_sql() -> dict[str, str]:
    from cardsettle.operators.replay import day_sql

    dollars = "CAST(CAST(CAST({c} AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS VARCHAR)"
    row = f"""rpad(coalesce(CAST(merchant_id AS VARCHAR), ''), 12, ' ') || rpad(coalesce(title, ''), 35, ' ')
       || rpad(substr(bsb, 1, 3) || '-' || substr(bsb, 4, 3) || coalesce(account, ''), 17, ' ')
       || lpad(coalesce({dollars.format(c='debit_cents')}, ''), 11, ' ')
       || lpad(coalesce({dollars.format(c='credit_cents')}, ''), 11, ' ')"""
    total = f"""SELECT debit AS debit_cents, credit AS credit_cents,
       'BALANCE TOTAL' || lpad({dollars.format(c='debit')}, 62, ' ') || lpad({dollars.format(c='credit')}, 11, ' ') AS line
FROM (SELECT CAST(coalesce(sum(debit_cents), 0) AS BIGINT) AS debit,
             CAST(coalesce(sum(credit_cents), 0) AS BIGINT) AS credit FROM day_entries)"""
    return {"rows": day_sql(f"SELECT lodgement_ref, {row} AS line FROM day_entries"), "total": day_sql(total)}


_REPORT_SQL = _report_sql()
SUMMARY_ROWS_SQL = _REPORT_SQL["rows"]
SUMMARY_TOTAL_SQL = _REPORT_SQL["total"]
