"""Read the input tables with fixed schemas, bound by column name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsettle.schemas import (
    FEED_SCHEMA,
    MERCHANTS_SCHEMA,
    ORGANISATION_SCHEMA,
    PARAMS_SCHEMA,
    RUN_EVENTS_SCHEMA,
    TERMINALS_SCHEMA,
)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, required: list[str] | None = None) -> DataFrame:
    """Read a Parquet table and bind its columns by name to ``schema``.

    Columns in ``required`` (all of them by default) must exist in the files: a missing
    column is an error, never a column of nulls. Extra columns are ignored, and each
    column is cast to its declared type.
    """
    df = spark.read.parquet(path)
    present = set(df.columns)
    needed = [f.name for f in schema.fields] if required is None else required
    missing = [c for c in needed if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw transaction feed in its fixed ten-column schema."""
    return read_with_schema(spark, path, FEED_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """The input tables of one settlement period, as lazy DataFrames."""

    feed: DataFrame
    terminals: DataFrame
    merchants: DataFrame
    organisation: DataFrame
    params: DataFrame
    run_events: DataFrame


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Load ``card_txns``, ``terminals``, ``merchants``, ``organisation``, ``settle_params``
    and ``run_events`` from ``folder/<name>.parquet``."""
    folder = folder.rstrip("/")
    return Tables(
        feed=read_feed(spark, f"{folder}/card_txns.parquet"),
        terminals=read_with_schema(spark, f"{folder}/terminals.parquet", TERMINALS_SCHEMA, ["terminal_id", "merchant_id", "terminal_type"]),
        merchants=read_with_schema(spark, f"{folder}/merchants.parquet", MERCHANTS_SCHEMA, ["merchant_id", "last_name", "bsb", "account"]),
        organisation=read_with_schema(spark, f"{folder}/organisation.parquet", ORGANISATION_SCHEMA),
        params=read_with_schema(spark, f"{folder}/settle_params.parquet", PARAMS_SCHEMA),
        run_events=read_with_schema(spark, f"{folder}/run_events.parquet", RUN_EVENTS_SCHEMA),
    )
