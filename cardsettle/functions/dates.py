"""Calendar expressions over wall-clock ``timestamp_ntz`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_of(ts: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(day_of(ts), "month")


def week_of(ts: Column | str) -> Column:
    """The Monday on or before the date (pure date arithmetic, no time zone involved)."""
    d = day_of(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def wall_clock(at: dt.datetime) -> Column:
    """``at`` as a ``timestamp_ntz`` literal. A plain literal would depend on the session's time zone."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(d: dt.date) -> Column:
    """Midnight at the start of ``d`` as a ``timestamp_ntz`` literal."""
    return wall_clock(dt.datetime(d.year, d.month, d.day))


def hour_start(ts: str) -> Column:
    """The start of the clock hour of a wall-clock timestamp, also in hours that clocks skip or repeat."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def compact_date(d: Column) -> Column:
    """``yyyyMMdd``, as used in lodgement references."""
    return F.date_format(d, "yyyyMMdd")


def file_date(d: Column) -> Column:
    """``ddMMyyyy``, as used in file names."""
    return F.date_format(d, "ddMMyyyy")


def header_date(d: Column) -> Column:
    """``ddMMyy``, as used in the bank file header."""
    return F.date_format(d, "ddMMyy")


def report_date(d: Column, sep: str = "-") -> Column:
    """``DD-MON-YYYY`` with an upper-case month, as printed in the summary report."""
    return F.upper(F.date_format(d, f"dd{sep}MMM{sep}yyyy"))
