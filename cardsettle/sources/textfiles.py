"""Write ordered text files, one per day, with exact file names.

Spark sorts each day's lines and streams them to a file in a work folder beside the target.
The finished files are then renamed into place, so readers never see half a file and a
retried task leaves no trace. Both go through Hadoop's file systems, like every other table,
so a path means the same place for all executors, with or without a scheme.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_day_files(lines: DataFrame, out_dir: str, file_name: Callable[[dt.date], str]) -> list[str]:
    """Write ``settle_date, line_no, line`` rows as one text file per ``settle_date``.

    ``file_name`` maps a ``datetime.date`` to the file's name. An existing file of the same
    name is replaced. Only file names pass through the driver. Returns the paths.
    """
    out_dir = out_dir.rstrip("/")
    work = f"{out_dir}/.writing-{uuid.uuid4().hex}"
    # Sorted by the very columns that the writer splits on, or it would sort again by them alone.
    by_day = lines.select(F.col("settle_date").cast("string").alias("day"), "line_no", "line").repartition("day")
    by_day.sortWithinPartitions("day", "line_no").select("day", "line").write.partitionBy("day").option(
        "maxRecordsPerFile", 0
    ).option("compression", "none").text(work)

    context = lines.sparkSession.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    folder = hadoop.Path(work)
    system = folder.getFileSystem(conf)
    files = hadoop.FileContext.getFileContext(system.makeQualified(folder).toUri(), conf)
    replace = context._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    parts = [part.getPath() for part in system.globStatus(hadoop.Path(f"{work}/day=*/part-*"))]
    days = [dt.date.fromisoformat(part.getParent().getName().removeprefix("day=")) for part in parts]
    if len(set(days)) < len(days):
        raise RuntimeError(f"a day's lines were split over several files in {work}")
    written = []
    for day, source in zip(days, parts, strict=True):
        target = f"{out_dir}/{file_name(day)}"
        files.rename(source, system.makeQualified(hadoop.Path(target)), replace)
        written.append(target)
    system.delete(folder, True)
    return sorted(written)
