"""The streaming ingest stages each number once across restarts and late files."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardsettle.operators import feed
from cardsettle.operators.fraud import arithmetic_breaks, card_velocity
from cardsettle.schemas import FEED_SCHEMA
from cardsettle.sources.tables import load_tables
from cardsettle.streaming.ingest import FeedStream

from .helpers import assert_same_rows, rows_of
from .tables import txn


def test_restart_and_late_files_give_the_batch_result(spark, sf_small, tmp_path):
    t = load_tables(spark, sf_small)
    rows = t.feed
    landing = str(tmp_path / "landing")
    source = f"{landing}/*/*.parquet"
    out = str(tmp_path / "stream")
    # The feed lands in three folders in collection order; the stream is stopped after the
    # first and restarted after the others arrive. The last holds late rows and repeats of
    # rows already staged.
    cut1, cut2 = "2024-02-01", "2024-03-10"
    rows.filter(F.col("download_ts") < F.lit(cut1)).coalesce(1).write.parquet(f"{landing}/part1")
    FeedStream(spark, out).run_available(source, t.terminals, t.merchants)
    rows.filter((F.col("download_ts") >= F.lit(cut1)) & (F.col("download_ts") < F.lit(cut2))).coalesce(1).write.parquet(f"{landing}/part2")
    late = rows.filter((F.col("download_ts") >= F.lit(cut2)) | F.col("download_ts").isNull())
    late.unionByName(rows.limit(50)).coalesce(1).write.parquet(f"{landing}/part3")
    stream = FeedStream(spark, out).run_available(source, t.terminals, t.merchants)
    assert_same_rows(rows_of(stream.staged()), rows_of(feed.first_versions(t.feed)))
    assert_same_rows(
        rows_of(stream.hourly_terminal_counts()),
        rows_of(
            feed.first_versions(t.feed)
            .filter(F.col("terminal_id").isNotNull() & F.col("txn_ts").isNotNull())
            .groupBy("terminal_id", F.date_trunc("hour", "txn_ts").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_txns"), F.sum("amount_cents").alias("amount_cents"))
        ),
    )


def test_stream_equals_batch_over_many_files(spark, sf_small, tmp_path):
    t = load_tables(spark, sf_small)
    landing = str(tmp_path / "landing")
    ordered = t.feed.withColumn("_d", F.to_date("download_ts"))
    for i, (lo, hi) in enumerate([("2000-01-01", "2024-02-01"), ("2024-02-01", "2024-03-01"), ("2024-03-01", "2100-01-01")]):
        part = ordered.filter((F.col("_d") >= F.lit(lo)) & (F.col("_d") < F.lit(hi)))
        if i == 0:
            part = part.unionByName(ordered.filter(F.col("_d").isNull()))
        part.drop("_d").coalesce(1).write.parquet(f"{landing}/f{i}.parquet")
    out = str(tmp_path / "stream")
    first_run = FeedStream(spark, out)
    query = first_run.start(f"{landing}/*.parquet", t.terminals, t.merchants, max_files_per_trigger=1)
    query.processAllAvailable()
    query.stop()
    # A second start resumes from the checkpoint and sees nothing new.
    stream = FeedStream(spark, out).run_available(f"{landing}/*.parquet", t.terminals, t.merchants)
    first = feed.first_versions(t.feed)
    assert_same_rows(rows_of(stream.staged()), rows_of(first))
    assert_same_rows(
        rows_of(stream.balance_breaks()),
        rows_of(arithmetic_breaks(first).select("txn_nr", "card_id", "terminal_id", "download_ts", "expected_cents", "actual_cents")),
    )
    assert_same_rows(rows_of(stream.velocity_alerts()), rows_of(card_velocity(first)))


def test_replayed_batch_is_idempotent(spark, sf_small, tmp_path):
    t = load_tables(spark, sf_small)
    stream = FeedStream(spark, str(tmp_path / "s"))
    batch = t.feed.limit(500)
    stream.process_batch(batch, 0, t.terminals, t.merchants)
    once = rows_of(stream.staged())
    stream.process_batch(batch, 0, t.terminals, t.merchants)
    assert rows_of(stream.staged()) == once
    stream.process_batch(batch, 1, t.terminals, t.merchants)
    assert rows_of(stream.staged()) == once


def test_small_files_share_a_batch(spark, tmp_path):
    # Made-up rows: each file holds one number of its own and a later version of number 1.
    landing = tmp_path / "landing"
    for k in range(6):
        rows = [txn(10 + k, f"2024-01-1{k} 18:00:00", 5, 7, None, None, 100, None), txn(1, f"2024-01-1{k} 19:00:00", 5, 7, None, None, k, None)]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(str(landing / f"f{9 - k}"))
    stream = FeedStream(spark, str(tmp_path / "stream")).run_available(f"{landing}/*/*.parquet")
    assert len(list((tmp_path / "stream" / "staged").glob("batch=*"))) == 1
    staged = {r.txn_nr: r.amount_cents for r in stream.staged().collect()}
    assert staged == {1: 0} | {10 + k: 100 for k in range(6)}


def test_seen_numbers_do_not_pass_through_the_driver(spark, tmp_path):
    stream = FeedStream(spark, str(tmp_path / "s"), ())
    rows = spark.createDataFrame([txn(k, "2024-01-15 18:00:00", 5, 7, None, None, 100, None) for k in range(4)], FEED_SCHEMA)  # made up
    stream.process_batch(rows.filter("txn_nr < 3"), 0, None, None)
    fresh = stream.unseen(rows, 1)
    assert [r.txn_nr for r in fresh.collect()] == [3]
    assert "Broadcast" not in fresh._jdf.queryExecution().executedPlan().toString()
