"""The bucketed previous-row and following-count helpers equal plain per-key windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsettle.operators.sequence import count_following, micros, with_previous


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1, 23, 50)
    rows = []
    for i in range(n):
        # One hot key with most rows, some keys with one row, times that cross hour
        # boundaries, ties on time, and a few gaps of several hours.
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 12)
        t = start + dt.timedelta(seconds=rnd.choice([0, 1, 30, 59, 60, 61, 600, 599, 3600, 7200 * 3]) * rnd.randint(0, 8))
        rows.append((i, key, t, rnd.randint(-5, 5)))
    return rows


def test_with_previous_matches_lag(spark):
    df = spark.createDataFrame(_rows(1), "nr bigint, k bigint, t timestamp_ntz, v bigint")
    got = sorted(tuple(r) for r in with_previous(df, ["k"], "t", "nr", ["v"]).select("nr", "prev_nr", "prev_t", "prev_v").collect())
    w = Window.partitionBy("k").orderBy("t", "nr")
    expected = sorted(
        tuple(r) for r in df.select("nr", F.lag("nr").over(w), F.lag("t").over(w), F.lag("v").over(w)).collect()
    )
    assert got == expected


def test_count_following_matches_range_window(spark):
    df = spark.createDataFrame(_rows(2), "nr bigint, k bigint, t timestamp_ntz, v bigint")
    span = 10 * 60 * 1_000_000
    got = sorted((r.nr, r.n_following) for r in count_following(df, ["k"], "t", span).collect())
    w = Window.partitionBy("k").orderBy("_t").rangeBetween(0, span - 1)
    expected = sorted(tuple(r) for r in df.withColumn("_t", micros("t")).select("nr", F.count(F.lit(1)).over(w)).collect())
    assert got == expected
