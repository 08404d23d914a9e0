"""An index of all transaction numbers that were ever staged.

The numbers are bucketed by hash, so a run that looks for its own numbers shuffles only these.
Beside that they lie in blocks of neighbouring numbers. Numbers rise over time, so a run opens
only the few blocks that its own numbers fall into, however long the history is.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle.sources import files

#: Fixed for the life of an index, since all its files must agree on them.
BUCKETS = 16
NUMBERS_PER_BLOCK = 50_000_000

_naming = threading.Lock()


def block_of(txn_nr: str) -> Column:
    """The block of a number."""
    return F.floor(F.col(txn_nr) / F.lit(NUMBERS_PER_BLOCK)).cast("bigint")


class SeenNumbers:
    """The index under one folder. Each run adds a part; readers name the parts that count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def part_path(self, part: str) -> str:
        return f"{self.root}/part={part}"

    def parts(self) -> list[str]:
        """The names of all parts, whether they count or not."""
        return [name.removeprefix("part=") for name in files.names_in(self.spark, self.root) if name.startswith("part=")]

    def _named(self, path: str, columns: str, partitions: str) -> str:
        """A table over ``path``, since Spark keeps buckets only for tables with a name."""
        name = f"cardsettle_seen_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (txn_nr BIGINT, {columns}) USING parquet PARTITIONED BY ({partitions}) "
            f"CLUSTERED BY (txn_nr) SORTED BY (txn_nr) INTO {BUCKETS} BUCKETS LOCATION '{location}'"
        )
        return name

    def add(self, numbers: DataFrame, part: str) -> None:
        """Write the ``txn_nr`` of ``numbers`` as a new part."""
        # Each part is written as a table of its own, so that two runs don't meet in one folder.
        with _naming:
            name = self._named(self.part_path(part), "block BIGINT", "block")
        numbers.select("txn_nr", block_of("txn_nr").alias("block")).repartition(BUCKETS, "txn_nr").write.insertInto(name)
        self.spark.sql(f"DROP TABLE {name}")  # the files stay

    def read(self, parts: list[str], blocks: list[int] | None = None) -> DataFrame:
        """The ``txn_nr`` in the given parts, of some blocks or of all."""
        if not parts or blocks == [] or not files.exists(self.spark, self.root):
            return self.spark.createDataFrame([], "txn_nr bigint")
        with _naming:
            name = self._named(self.root, "part STRING, block BIGINT", "part, block")
            self.spark.sql(f"MSCK REPAIR TABLE {name}")
            found = self.spark.table(name).filter(F.col("part").isin(parts))
        return (found if blocks is None else found.filter(F.col("block").isin(blocks))).select("txn_nr")
