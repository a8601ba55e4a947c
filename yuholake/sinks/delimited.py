"""Delimited text files written one per key, streamed from executor tasks.

Rows are hash-partitioned by the output file name and sorted within each
partition, so every file is written by exactly one task, row after row,
without holding the file in memory. Encoding, separator, an optional banner
line before the header and a byte-order mark are chosen per call; quotes are
doubled inside quoted fields.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from yuholake.sinks.files import full_uri, open_filesystem, open_for_replace

# Byte-order marks written before the text of each encoding, when asked for.
BOMS = {"utf-8": b"\xef\xbb\xbf", "utf-16-le": b"\xff\xfe", "utf-16-be": b"\xfe\xff"}


def _delimited_line(columns: list[str], sep: str) -> Column:
    """The fields of a row as one line, quoted where the separator, a quote or a line break is in them."""
    fields = []
    for c in columns:
        text = F.coalesce(F.col(c).cast("string"), F.lit(""))
        special = [F.contains(text, F.lit(mark)) for mark in (sep, '"', "\n", "\r")]
        if len(columns) == 1:
            # A line without a character would be no row.
            special.append(text == "")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.when(reduce(Column.__or__, special), quoted).otherwise(text))
    return F.concat_ws(sep, *fields)


def write_delimited_files(df: DataFrame, folder: str, name_col: str, columns: list[str],
                          sep: str = ",", encoding: str = "utf-8", bom: bool = False,
                          banner: str | None = None, header: list[str] | None = None,
                          line_end: str = "\n", partitions: int | None = None) -> DataFrame:
    """Write ``columns`` of ``df`` as one delimited file per value of ``name_col``.

    ``name_col`` holds the file's path relative to ``folder``. Values are text
    (nulls as empty fields); a field holding the separator, a quote or a line
    break is quoted. Returns (name, rows) per file when computed; run it with
    :func:`yuholake.sinks.files.land`.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    head = header or columns
    schema = StructType([StructField("name", StringType()), StructField("rows", LongType())])
    prepared = (df.select(F.col(name_col).alias("_name"), _delimited_line(columns, sep).alias("_line"))
                .repartition(n, "_name").sortWithinPartitions("_name"))
    uri = full_uri(spark, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(uri)
        buf = io.StringIO()
        csv.writer(buf, delimiter=sep, quotechar='"', doublequote=True,
                   lineterminator=line_end, quoting=csv.QUOTE_MINIMAL).writerow(head)
        current, stream, commit, count, done = None, None, None, 0, []
        for batch in batches:
            for name, rows in groupby(zip(batch["_name"], batch["_line"]), itemgetter(0)):
                if name != current:
                    if stream is not None:
                        commit()
                        done.append((current, count))
                    current, count = name, 0
                    stream, commit = open_for_replace(filesystem, f"{base.rstrip('/')}/{name}")
                    if bom:
                        stream.write(BOMS[encoding.lower()])
                    if banner is not None:
                        stream.write((banner + line_end).encode(encoding))
                    stream.write(buf.getvalue().encode(encoding))
                lines = [line for _, line in rows]
                stream.write((line_end.join(lines) + line_end).encode(encoding))
                count += len(lines)
        if stream is not None:
            commit()
            done.append((current, count))
        yield pd.DataFrame(done, columns=["name", "rows"])

    return prepared.mapInPandas(write, schema)
