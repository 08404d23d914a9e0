"""Build small input folders for tests from Python rows."""

from __future__ import annotations

import datetime as dt

from cardsettle.schemas import FEED_SCHEMA, MERCHANTS_SCHEMA, ORGANISATION_SCHEMA, PARAMS_SCHEMA, RUN_EVENTS_SCHEMA, TERMINALS_SCHEMA

_SCHEMAS = {
    "card_txns": FEED_SCHEMA,
    "terminals": TERMINALS_SCHEMA,
    "merchants": MERCHANTS_SCHEMA,
    "organisation": ORGANISATION_SCHEMA,
    "settle_params": PARAMS_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def txn(nr, download, terminal, card, used, old, amount, new, status="OK", error=None):
    return (nr, ts(download) if download else None, terminal, card, ts(used) if used else None, old, amount, new, status, error)


def write_tables(spark, folder: str, **rows) -> str:
    """Write each named table's rows as ``folder/<name>.parquet``; missing tables are empty
    (``run_events``) or must be given."""
    rows.setdefault("run_events", [])
    for name, schema in _SCHEMAS.items():
        data = rows[name]
        if name == "terminals":
            data = [r if len(r) == 5 else (r[0], r[1], "RETAIL", None, dt.date(2020, 1, 1)) for r in data]
        if name == "merchants":
            data = [r if len(r) == 6 else (r[0], r[1], None, r[2], r[3], dt.date(2020, 1, 1)) for r in data]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


# A made-up two-day scenario: four merchants, five terminals, seven transactions.
GOLDEN = dict(
    settle_params=[("DMIN", "20.00")],
    organisation=[("000000001", "SETTLEMENT CENTRE", "099001")],
    terminals=[(10, 1), (11, 1), (20, 2), (30, 3), (40, 4)],
    merchants=[
        (1, "Alpha Newsagency", "012345", "111111111"),
        (2, "Beta Parking", "062000", "222222222"),
        (3, "Gamma University Canteen and Coffee Cart", "083004", "333333333"),
        (4, "Delta Vending", "013000", "444444444"),
    ],
    card_txns=[
        txn(1, "2024-01-15 18:00:00", 10, 100, "2024-01-15 09:00:00", 10000, 1500, 8500),
        txn(2, "2024-01-15 18:00:00", 11, 100, "2024-01-15 10:00:00", 8500, 1000, 7500),
        txn(3, "2024-01-15 18:00:00", 20, 200, "2024-01-15 11:00:00", 5000, 2000, 3000),
        txn(4, "2024-01-15 18:00:00", 30, 300, "2024-01-15 12:00:00", 9000, 4050, 4950, "ERR", "E01"),
        txn(5, "2024-01-15 18:00:00", 99, 300, "2024-01-15 13:00:00", 4950, 700, 4250),
        txn(6, "2024-01-16 18:00:00", 20, 200, "2024-01-15 23:00:00", 8000, 1, 7999),
        txn(7, "2024-01-16 18:00:00", 10, 100, "2024-01-16 09:00:00", 7500, 300, 7500),
    ],
)
