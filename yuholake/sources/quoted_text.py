"""Large UTF-16 files of delimited, quoted text, read in byte ranges.

A line break ends a row only outside of quotes, and whether a place is inside
depends on all quotes before it. So each range of a large file first counts its
quotes; if the ranges before it hold an odd number, it begins inside. Then all
ranges are parsed at the same time, each from its first new row to the end of
the last row that begins in it. Quotes that open in the middle of a field are
plain text to the parser and would upset the count: a file with any is parsed
as a whole.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yuholake.sources.ranges import RANGE_BYTES, byte_ranges, open_ranged
from yuholake.sources.text import UTF16LE_BOM, delimited_rows, fit_row

QUOTE, NEWLINE, RETURN, MARK = ord('"'), ord("\n"), ord("\r"), 0xFEFF
# Rows handed to Arrow at a time, and bytes read at first beyond a range for its last row.
CHUNK_ROWS = 20000
BEYOND = 1 << 16


def _codec(file: BinaryIO) -> tuple[str, str]:
    """The codec and the NumPy type of a UTF-16 file; without a mark it is big-endian."""
    file.seek(0)
    return ("utf-16-le", "<u2") if file.read(2) == UTF16LE_BOM else ("utf-16-be", ">u2")


def _units(file: BinaryIO, start: int, stop: int, kind: str) -> np.ndarray:
    """The 16-bit units from ``start``, and the one before it."""
    file.seek(max(0, start - 2))
    data = file.read(stop - max(0, start - 2))
    if not start:
        # A mark stands in for what is before the file.
        data = np.array([MARK], kind).tobytes() + data
    return np.frombuffer(data[:len(data) // 2 * 2], kind)


def _summaries(separator: str):
    """Task function: quotes of each range, and whether all that open do so at the start of a field, if the
    range begins outside or inside of quotes."""
    before_opening = [ord(separator), NEWLINE, RETURN, MARK, QUOTE]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, start, stop in zip(batch["path"], batch["start"], batch["stop"]):
                with open_ranged(path) as file:
                    units = _units(file, start, stop, _codec(file)[1])
                quotes = np.flatnonzero(units[1:] == QUOTE)
                at_start = np.isin(units[quotes], before_opening)
                rows.append((path, start, len(quotes), bool(at_start[::2].all()), bool(at_start[1::2].all())))
            yield pd.DataFrame(rows, columns=["path", "start", "quotes", "outside", "inside"])

    return run


def _with_beginnings(ranges: DataFrame, separator: str) -> DataFrame:
    """Add ``in_quotes``, how each range begins; files with quotes in plain fields become one range."""
    large = ranges.where(F.col("length") > F.col("stop") - F.col("start"))
    found = large.mapInPandas(_summaries(separator), "path string, start long, quotes long, outside boolean, inside boolean")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begun = found.withColumn("in_quotes", F.coalesce(F.sum("quotes").over(before) % 2 == 1, F.lit(False)))
    regular = F.bool_and(F.when(F.col("in_quotes"), F.col("inside")).otherwise(F.col("outside")))
    begun = begun.select("path", "start", "in_quotes", regular.over(Window.partitionBy("path")).alias("regular"))
    # A few numbers for each range; a shuffle would gather the ranges in fewer tasks than they were dealt to.
    return (ranges.join(F.broadcast(begun), ["path", "start"], "left").fillna(False, "in_quotes").fillna(True, "regular")
            .where(F.col("regular") | (F.col("start") == 0))
            .withColumn("stop", F.when(F.col("regular"), F.col("stop")).otherwise(F.col("length"))))


def _row_text(file: BinaryIO, start: int, stop: int, length: int, in_quotes: bool) -> str:
    """The text of all rows that begin in a range."""
    codec, kind = _codec(file)
    beyond = BEYOND
    while True:
        reached = min(length, stop + beyond)
        units = _units(file, start, reached, kind)
        quotes = np.flatnonzero(units[1:] == QUOTE) + 1
        breaks = np.flatnonzero(units == NEWLINE)
        breaks = breaks[(np.searchsorted(quotes, breaks) % 2 == 1) == in_quotes]
        # Unit 0 is the one before the range.
        last = (stop - start) // 2
        first = 1 if start == 0 else int(breaks[0]) + 1 if len(breaks) else len(units)
        if first > last:
            return ""
        ends = breaks[breaks >= last]
        if len(ends) or reached == length:
            return units[first:int(ends[0]) + 1 if len(ends) else None].tobytes().decode(codec, "replace")
        beyond *= 4


def read_quoted(files: DataFrame, columns: list[str], separator: str = "\t", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(path, then ``columns`` as text, by position) for every row of headed UTF-16 files of (path, length).

    Short rows are filled up with nulls, long ones cut, and blank lines passed
    over. Fields are returned as they are, empty ones too.
    """
    names = ["path", *columns]

    def rows(path: str, file: BinaryIO, start: int, stop: int, length: int, in_quotes: bool) -> Iterator[tuple]:
        if start == 0 and stop == length:
            codec = _codec(file)[0]
            file.seek(0)
            text = io.TextIOWrapper(io.BufferedReader(file, 1 << 20), codec, "replace", newline="")
        else:
            text = io.StringIO(_row_text(file, start, stop, length, in_quotes), newline="")
        found = delimited_rows(text, separator)
        if start == 0:
            next(found, None)
        for row in found:
            yield path, *fit_row(row, len(columns))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for batch in batches:
            for r in batch.itertuples(index=False):
                with open_ranged(r.path) as file:
                    for row in rows(r.path, file, r.start, r.stop, r.length, r.in_quotes):
                        out.append(row)
                        if len(out) >= CHUNK_ROWS:
                            yield pd.DataFrame(out, columns=names)
                            out = []
        yield pd.DataFrame(out, columns=names)

    ranges = _with_beginnings(byte_ranges(files, range_bytes // 2 * 2), separator)
    return (ranges.select("path", "start", "stop", "length", "in_quotes")
            .mapInPandas(parse, ", ".join(f"{c} string" for c in names)))
