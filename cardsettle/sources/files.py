"""Small files and folders through Hadoop's file systems, so that a path means the same everywhere."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The file system of ``path`` and its full form there."""
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(context._jsc.hadoopConfiguration())
    return system, system.makeQualified(where)


def exists(spark: SparkSession, path: str) -> bool:
    system, where = _at(spark, path)
    return system.exists(where)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if it doesn't exist."""
    system, where = _at(spark, folder)
    return sorted(found.getPath().getName() for found in system.listStatus(where)) if system.exists(where) else []


def size_and_count(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Bytes in the data files of ``folder``, and their number."""
    system, where = _at(spark, folder)
    data = [found.getLen() for found in system.listStatus(where) if found.getPath().getName()[0] not in "._"]
    return sum(data), len(data)


def read_text(spark: SparkSession, path: str) -> str:
    system, where = _at(spark, path)
    stream = system.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder. Only for what the caller has made itself."""
    system, where = _at(spark, path)
    system.delete(where, True)


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole content unless it exists, and say whether it was created.

    Of several writers, on any machine, exactly one succeeds. This needs a file system that
    never renames onto an existing file, such as HDFS, or a local one.
    """
    _, where = _at(spark, path)
    folder, name = path.rsplit("/", 1)
    system, work = _at(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = system.create(work)
    stream.write(bytearray(text.encode()))
    stream.close()
    try:
        if where.toUri().getScheme() == "file":  # where a rename would replace the file
            os.link(work.toUri().getPath(), where.toUri().getPath())
        else:
            context = spark.sparkContext
            hadoop = context._jvm.org.apache.hadoop.fs
            files = hadoop.FileContext.getFileContext(where.toUri(), context._jsc.hadoopConfiguration())
            files.rename(work, where, context._gateway.new_array(hadoop.Options.Rename, 0))
        return True
    except FileExistsError:
        return False
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    finally:
        system.delete(work, False)
