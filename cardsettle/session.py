"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock timestamps are stored without a zone, so the
# session zone is pinned; adaptive execution re-plans joins and skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cardsettle") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("CARDSETTLE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach. Only a
    single-process local session without the setting gets a folder of its own.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cardsettle-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's persistent output."""
    return f"{checkpoint_root(spark)}/cardsettle/{label}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan: Spark would
    otherwise recompute it per branch, because each branch prunes different columns and
    so cannot reuse the other's shuffle. A reliable checkpoint survives the loss of an
    executor, unlike a cached or locally checkpointed copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder and read it back.

    Like ``materialized`` it cuts the lineage, but later readers fetch only the columns they
    use and the planner knows the table's size, so it broadcasts it only while it is small.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
