"""Continuous ingest of the transaction feed with Structured Streaming.

The feed is read as a file stream with its fixed schema. Each micro-batch is handled by
``foreachBatch``:

1. numbers already staged by earlier batches are dropped, so a number is staged once however
   late a repeat or re-send comes. They are looked up in an index (``sources.seen``), of which a
   batch opens only the blocks that its own numbers fall into; of the others the first versions are
   kept, and as in the daily ingest a null number or two different first versions stop the job;
2. the new rows are written as the batch's own folder ``staged/batch=<id>``; a batch that
   is replayed after a restart overwrites its folder and reads only earlier batches, so
   the result is exactly-once;
3. those derived tables that the stream was asked for are updated from the new rows only: per-terminal hourly counts and
   per-merchant turnover as partial sums (merged when read), balance-break alerts emitted
   once as their row arrives, and card velocity alerts recomputed for the ten-minute
   slots the batch touched.

Progress (offsets and the commit log) lives in the checkpoint folder, so stopping and
restarting at any point neither loses nor repeats a row. No watermark is used: late rows
are never dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsettle.functions.dates import hour_start, wall_clock
from cardsettle.operators.dimensions import owners
from cardsettle.operators.feed import first_versions
from cardsettle.operators.fraud import arithmetic_breaks
from cardsettle.operators.sequence import count_following, micros
from cardsettle.schemas import FEED_COLUMNS, FEED_SCHEMA
from cardsettle.sources.seen import SeenNumbers, block_of

VELOCITY_SPAN_MICROS = 10 * 60 * 1_000_000
VELOCITY_THRESHOLD = 6

#: A batch takes whole files of about this size together. Each batch costs some seconds and looks up
#: all earlier ones, so their number must follow the size of the feed and not its number of files.
BATCH_BYTES = 1 << 30

#: The tables a stream can keep up to date beside the staged one.
DERIVED = ("hourly", "turnover", "breaks", "velocity")


class FeedStream:
    """Paths and readers of one streaming ingest under ``out_dir``.

    ``derived`` names the tables to build beside the staged one; keep it the same over restarts.
    """

    def __init__(self, spark: SparkSession, out_dir: str, derived: Iterable[str] = DERIVED):
        self.spark = spark
        self.derived = frozenset(derived)
        self.out_dir = out_dir.rstrip("/")
        self.seen = SeenNumbers(spark, self.path("seen"))

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self.path(name)
        full = f"{schema}, batch bigint"
        if not self._exists(path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", path).parquet(path)

    # -- readers of the results ---------------------------------------------------------------
    def staged(self) -> DataFrame:
        """Every staged row: one per transaction number."""
        return self._read("staged", FEED_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ")).select(*FEED_COLUMNS)

    def hourly_terminal_counts(self) -> DataFrame:
        parts = self._read("hourly", "terminal_id bigint, window_start timestamp_ntz, n_txns bigint, amount_cents bigint")
        return parts.groupBy("terminal_id", "window_start").agg(F.sum("n_txns").alias("n_txns"), F.sum("amount_cents").alias("amount_cents"))

    def merchant_turnover(self) -> DataFrame:
        parts = self._read("turnover", "merchant_id bigint, n_txns bigint, turnover_cents bigint")
        return parts.groupBy("merchant_id").agg(
            F.sum("n_txns").alias("n_txns"), F.coalesce(F.sum("turnover_cents"), F.lit(0)).cast("bigint").alias("turnover_cents")
        )

    def balance_breaks(self) -> DataFrame:
        parts = self._read(
            "breaks", "txn_nr bigint, card_id bigint, terminal_id bigint, download_ts timestamp_ntz, expected_cents bigint, actual_cents bigint"
        )
        return parts.drop("batch")

    def velocity_alerts(self) -> DataFrame:
        """The latest version of each alert (a late row can raise an alert's count)."""
        parts = self._read("velocity", "txn_nr bigint, card_id bigint, window_start timestamp_ntz, n_txns bigint")
        latest = parts.groupBy("txn_nr").agg(F.max_by(F.struct("card_id", "window_start", "n_txns"), "batch").alias("a"))
        return latest.select("txn_nr", "a.card_id", "a.window_start", "a.n_txns").filter(F.col("n_txns") >= VELOCITY_THRESHOLD)

    # -- the micro-batch step -----------------------------------------------------------------
    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch={batch_id}")

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch whose numbers no earlier batch has staged."""
        parts = [name for name in self.seen.parts() if int(name) < batch_id]
        blocks = [r.block for r in batch.select(block_of("txn_nr").alias("block")).distinct().collect()] if parts else []
        # Merged, as a broadcast would send the numbers through the driver once for each batch.
        return batch.join(self.seen.read(parts, blocks).hint("merge"), "txn_nr", "left_anti")

    def process_batch(self, batch: DataFrame, batch_id: int, terminals: DataFrame | None, merchants: DataFrame | None) -> None:
        self._write(first_versions(self.unseen(batch, batch_id), what="streamed"), "staged", batch_id)
        new = self.spark.read.schema(FEED_SCHEMA).parquet(f"{self.path('staged')}/batch={batch_id}")
        # A replayed batch adds the same numbers once more, which changes nothing.
        self.seen.add(new, str(batch_id))

        if "hourly" in self.derived:
            hourly = new.filter(F.col("terminal_id").isNotNull() & F.col("txn_ts").isNotNull()).groupBy(
                "terminal_id", hour_start("txn_ts").alias("window_start")
            ).agg(F.count(F.lit(1)).alias("n_txns"), F.sum("amount_cents").alias("amount_cents"))
            self._write(hourly, "hourly", batch_id)
        if "turnover" in self.derived and terminals is not None and merchants is not None:
            attributed = new.join(owners(terminals, merchants).select("terminal_id", "merchant_id"), "terminal_id")
            turnover = attributed.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n_txns"), F.sum("amount_cents").alias("turnover_cents"))
            self._write(turnover, "turnover", batch_id)
        if "breaks" in self.derived:
            breaks = arithmetic_breaks(new).select("txn_nr", "card_id", "terminal_id", "download_ts", "expected_cents", "actual_cents")
            self._write(breaks, "breaks", batch_id)
        if "velocity" in self.derived:
            self._write(self._velocity_updates(new, batch_id), "velocity", batch_id)

    def _velocity_updates(self, new: DataFrame, batch_id: int) -> DataFrame:
        """Alerts whose count may have changed: rows in the new rows' ten-minute slot or the
        one before it, counted over their slot and the next."""
        slot = F.floor(micros("txn_ts") / F.lit(VELOCITY_SPAN_MICROS)).cast("bigint")
        timed = F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull()
        touched = new.filter(timed).select("card_id", slot.alias("_slot")).distinct()
        affected = touched.unionByName(touched.select("card_id", (F.col("_slot") - 1).alias("_slot"))).distinct()
        context_slots = affected.unionByName(affected.select("card_id", (F.col("_slot") + 1).alias("_slot"))).distinct()
        staged = self._read("staged", "txn_nr bigint, card_id bigint, txn_ts timestamp_ntz").filter(F.col("batch") <= batch_id)
        # Literal bounds let the scan skip all files and row groups of other times.
        times = new.filter(timed).agg(F.min("txn_ts").alias("lo"), F.max("txn_ts").alias("hi")).first()
        if times.lo is not None:
            margin = dt.timedelta(microseconds=2 * VELOCITY_SPAN_MICROS)
            staged = staged.filter(F.col("txn_ts").between(wall_clock(times.lo - margin), wall_clock(times.hi + margin)))
        staged = staged.filter(timed).withColumn("_slot", slot)
        context = staged.join(context_slots, ["card_id", "_slot"], "left_semi").select("txn_nr", "card_id", "txn_ts", "_slot")
        counted = count_following(context.drop("_slot"), ["card_id"], "txn_ts", VELOCITY_SPAN_MICROS).withColumn("_slot", slot)
        candidates = counted.join(affected, ["card_id", "_slot"], "left_semi")
        return candidates.filter(F.col("n_following") >= VELOCITY_THRESHOLD).select(
            "txn_nr", "card_id", F.col("txn_ts").alias("window_start"), F.col("n_following").cast("bigint").alias("n_txns")
        )

    # -- running ------------------------------------------------------------------------------
    def start(
        self,
        source: str,
        terminals: DataFrame | None = None,
        merchants: DataFrame | None = None,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start (or resume, from the checkpoint) the ingest of the Parquet files at ``source``.

        A batch takes files up to ``BATCH_BYTES``, or the given number of files.
        """
        limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
        stream = self.spark.readStream.schema(FEED_SCHEMA).option(*limit).parquet(source)
        writer = stream.writeStream.foreachBatch(lambda df, bid: self.process_batch(df, bid, terminals, merchants)).option(
            "checkpointLocation", self.path("checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, source: str, terminals: DataFrame | None = None, merchants: DataFrame | None = None, max_files_per_trigger: int | None = None):
        """Process every file available now, then stop."""
        query = self.start(source, terminals, merchants, max_files_per_trigger, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self
