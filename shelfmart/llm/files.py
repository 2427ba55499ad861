"""Binary files written by Spark and read in ranges by its tasks.

Spark's text writer puts out a column's bytes as they are and a line feed after
each row. With one row a file, that stores any content whose last byte is a
line feed, on every file system that Spark writes to, and a lost task leaves
no half file behind.
"""

from __future__ import annotations

import re

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(contents: DataFrame, folder: str) -> None:
    """Write each row's only column, binary, as a file; contents must end in a line feed."""
    column = F.col(contents.columns[0])
    body = contents.select(F.substring(column, F.lit(1), F.length(column) - 1).cast("string").alias("value"))
    body.write.option("maxRecordsPerFile", 1).text(folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length)`` of the files in a folder; their contents are not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def open_file(path: str) -> NativeFile:
    """Open a file for reading in ranges, by its URI or its absolute path."""
    system, place = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
    return system.open_input_file(place)
