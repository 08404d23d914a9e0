"""Per-key ordered comparisons that stay parallel when one key holds much of the data.

A plain ``lag`` over ``Window.partitionBy(card)`` sends every row of a card to one task;
a card (or terminal) holding a third of the feed would then be one task's work. Here rows
are split into time buckets: the previous row is found inside the ``(key, bucket)``
partition, and the first row of a bucket takes the last row of the key's previous
non-empty bucket from a per-bucket summary, which has one row per key and bucket and is
built with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})"


def micros(col: str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock ``timestamp_ntz`` (no time zone)."""
    return F.expr(EPOCH_MICROS.format(col=col))


def hour_bucket(col: str) -> Column:
    """Whole hours since 1970-01-01 of a wall-clock timestamp."""
    return F.floor(micros(col) / F.lit(3_600_000_000)).cast("bigint")


def with_previous(df: DataFrame, keys: list[str], ts: str, tiebreak: str, carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for ``c`` in ``carry``: the values of the row before each row among
    rows with the same ``keys``, ordered by ``ts`` then ``tiebreak``. Rows with a null key
    or ``ts`` must be removed by the caller. The first row of each key gets NULLs."""
    order_cols = [ts, tiebreak]
    packed = F.struct(*[F.col(c).alias(c) for c in dict.fromkeys(order_cols + carry)])
    rows = df.withColumn("_bucket", hour_bucket(ts)).withColumn("_row", packed)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(ts, tiebreak)
    rows = rows.withColumn("_prev_in", F.lag("_row").over(in_bucket))
    last = rows.groupBy(*keys, "_bucket").agg(F.max("_row").alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(by_bucket).alias("_prev_bucket"))
    joined = rows.join(carried, [*keys, "_bucket"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    out = joined.select(*df.columns, *[prev[c].alias(f"{prefix}{c}") for c in dict.fromkeys(order_cols + carry)])
    return out


def count_following(df: DataFrame, keys: list[str], ts: str, span_micros: int) -> DataFrame:
    """Add ``n_following``: rows with the same ``keys`` whose ``ts`` lies in
    ``[ts, ts + span)``, the row itself and ties included.

    Time is cut into slots of ``span``; every row is copied once into the slot before its
    own, so each ``(key, slot)`` partition sees all rows that can fall in a window starting
    inside it. Work per partition is bounded by two slots of one key.
    """
    t = micros(ts)
    slot = F.floor(t / F.lit(span_micros)).cast("bigint")
    base = df.withColumn("_t", t).withColumn("_slot", slot)
    own = base.withColumn("_own", F.lit(True))
    spill = base.withColumn("_slot", F.col("_slot") - 1).withColumn("_own", F.lit(False))
    both = own.unionByName(spill)
    w = Window.partitionBy(*keys, "_slot").orderBy("_t").rangeBetween(0, span_micros - 1)
    counted = both.withColumn("n_following", F.count(F.lit(1)).over(w))
    return counted.filter(F.col("_own")).drop("_t", "_slot", "_own")
