"""Headed CSV output: filings metadata files and mart exports.

Spark's CSV writer trims spaces and escapes quotes with a backslash by
default; both are switched off here so names with leading or trailing
(full-width) spaces and embedded quotes survive a round trip: quotes are
doubled, values holding the separator, quotes or newlines are quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BOM = "\ufeff"
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def write_headed_csv(df: DataFrame, path: str, bom: bool = False, single_file: bool = True,
                     mode: str = "errorifexists", order: list[Column] | None = None) -> None:
    """Write ``df`` as headed CSV; ``bom`` puts a UTF-8 byte-order mark before the header.

    The mark is written as the first character of the first column name, so
    it lands exactly once, at the start of the header line. ``single_file``
    writes one file (a run's metadata or one exported table); otherwise each
    partition writes its own file in parallel. ``order`` sorts that one file.
    """
    out = df
    if single_file:
        # A shuffle, so that only the writing runs in one task and not what computes the rows.
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    if bom:
        first = df.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def publish_single_file(spark: SparkSession, folder: str, target: str) -> None:
    """Give the one file that a job has just written to ``folder`` the name ``target``."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    part = store.globStatus(path(f"{folder}/part-*"))[0].getPath()
    if not store.rename(part, path(target)):
        raise OSError(f"{part} could not be renamed to {target}")


def read_headed_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headed CSV written by :func:`write_headed_csv`, every column as text, by position."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text the way the CSV writer renders it."""
    cols = []
    for field in df.schema.fields:
        t = field.dataType.typeName()
        c = F.col(field.name)
        if t == "date":
            c = F.date_format(c, DATE_FORMAT)
        elif t.startswith("timestamp"):
            c = F.date_format(c, TIMESTAMP_FORMAT)
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)
