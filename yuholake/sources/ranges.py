"""Files that tasks read by byte range, so that none has to fit in memory.

A folder is listed without its contents; each task then opens the files of its
rows through PyArrow's file-system layer and reads only the bytes it needs.
"""

from __future__ import annotations

import re
from typing import BinaryIO
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yuholake.sinks.files import open_filesystem

# Bytes of a range: small enough that a task can hold several arrays of its size.
RANGE_BYTES = 16 << 20
# Files opened by one task at most, however small they are.
TASK_FILES = 1000


def listed_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """(path, length, modificationTime) of the files below ``path`` whose name matches; nothing of them is read.

    Spark's scans pass over files without a byte; here they are listed, with a
    length of zero and no time.
    """
    scan = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
            .load(path))
    # The file index spells local paths with three slashes and encodes special characters.
    names = [(re.sub("^file:/+", "file:/", unquote(name)),) for name in scan.inputFiles()]
    return (spark.createDataFrame(names, "path string")
            .join(scan.select("path", "length", "modificationTime"), "path", "left")
            .fillna(0, "length"))


def open_ranged(uri: str) -> BinaryIO:
    """A file, by its full URI, for reading at any place."""
    filesystem, target = open_filesystem(uri)
    return filesystem.open_input_file(target)


def byte_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(path, length, start, stop): the files of (path, length) cut into ranges, dealt evenly to tasks.

    Ranges begin at multiples of ``range_bytes``; files without a byte have none.
    """
    n_files, total = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(1, -(-total // range_bytes), -(-n_files // TASK_FILES))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    return (files.where("length > 0").select("path", "length", starts.alias("start")).repartition(tasks)
            .withColumn("stop", F.least("length", F.col("start") + range_bytes)))
