"""Which files of the transaction feed a run has to read.

The feed grows by new files, and a file never changes. Once every row of a file has been visible to
a run, no later run needs it again. A file with rows of later days stays open.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.functions.dates import day_start
from cardsettle.session import stored
from cardsettle.sources.seen import block_of


def _file_names(feed: DataFrame) -> set[str]:
    """As Spark writes them in a row's metadata, which has fewer slashes after ``file:``."""
    return {re.sub(r"^file:/+", "file:/", path) for path in feed.inputFiles()}


def unread(feed: DataFrame, finished: DataFrame) -> DataFrame:
    """The feed without the files in ``finished(file)``, which Spark then doesn't open."""
    names = _file_names(feed)
    known = names & {row.file for row in finished.select("file").collect()} if names else names
    return feed.filter(F.col("_metadata.file_path").isin(sorted(names - known))) if known else feed


def finished_files(feed: DataFrame, d: dt.date) -> tuple[DataFrame, list[int]]:
    """The files (``file``) of which all rows are visible on ``d``, and the blocks of all visible numbers.

    A feed that doesn't come from files has none to list.
    """
    later = F.col("download_ts") >= day_start(d + dt.timedelta(days=1))
    name = F.col("_metadata.file_path") if _file_names(feed) else F.lit(None).cast("string")
    blocks = F.collect_set(F.when(F.coalesce(later, F.lit(False)), None).otherwise(block_of("txn_nr")))
    found = stored(feed.groupBy(name.alias("file")).agg(F.max(later).alias("later"), blocks.alias("blocks")), "feed-files")
    visible = sorted(row.block for row in found.select(F.explode("blocks").alias("block")).distinct().collect())
    return found.filter("file is not null and not coalesce(later, false)").select("file"), visible
