"""Read the written bank files back as lines, in their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_bank_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, settle_date, line_no, line`` of all ``*_DS_ddMMyyyy.dat`` files in ``folder``; dates come from their names."""
    lines = spark.read.option("pathGlobFilter", "*_DS_*.dat").text(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    in_file = Window.partitionBy("file").orderBy("block", "place")  # one line for each merchant paid that day
    day = F.to_date(F.regexp_extract("file", "_DS_([0-9]{8})[.]dat$", 1), "ddMMyyyy")
    return lines.select("file", day.alias("settle_date"), F.row_number().over(in_file).alias("line_no"), "line")
