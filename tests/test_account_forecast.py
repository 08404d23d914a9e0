"""The working account forecast: weekday means, and less error than repeating the last week."""

from __future__ import annotations

import datetime as dt

from cardsettle.operators.forecast import debit_forecast
from cardsettle.plans import queries as q

LAST = dt.date(2024, 2, 29)


def test_a_day_needs_what_its_weekday_took(spark):
    days = [(LAST - dt.timedelta(days=k), c) for k, c in ((0, 100), (7, 300), (14, 50_000), (1, 7), (1, 8))]
    found = debit_forecast(spark.createDataFrame([*days, (LAST + dt.timedelta(days=1), 9)], "settle_date date, credit_cents long"), LAST, n_days=8, weeks=2)
    rows = {r.day: r.forecast_cents for r in found.collect()}
    assert len(rows) == 8 and {d.day: c for d, c in rows.items() if c} == {6: 8, 7: 200}


def test_better_than_the_last_week_again(spark, sf_medium):
    actual = {r[0]: r[1] for r in q.settlement_replay(spark, sf_medium).groupBy("settle_date").sum("credit_cents").collect()}
    forecast = {r.day: r.forecast_cents for r in q.working_account_forecast(spark, sf_medium).collect()}
    again = {d: actual.get(LAST - dt.timedelta(days=(LAST - d).days % 7), 0) for d in forecast}
    assert len(forecast) == 31 and min(forecast.values()) >= 0
    errors = [sum(abs(actual.get(d, 0) - guess[d]) for d in forecast) for guess in (forecast, again)]
    assert errors[0] <= errors[1]
