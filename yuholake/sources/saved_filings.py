"""Saved filings: JSON arrays and JSON Lines, read in byte ranges.

Where an element of an array begins depends on all quotes and brackets before
it. So every range of a large file first reports how many quotes it holds and
how far its brackets nest, once for each way it may begin: outside or inside a
string. Sums over the ranges before it then tell how a range really begins, and
all ranges are parsed at the same time. The text that begins in a range belongs
to it, even where it ends in the next. A file of one range is read only once.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yuholake.session import ensure_checkpoint_dir
from yuholake.sources.files import typed_filings
from yuholake.sources.ranges import RANGE_BYTES, byte_ranges, listed_files, open_ranged
from yuholake.tables import FILING_COLUMNS

log = logging.getLogger(__name__)
# Broken files, and unreadable lines of each, named in the log at most; the status lists them all.
LOGGED_FILES = 20

QUOTE, BACKSLASH, NEWLINE, OPEN_BRACE = b'"\\\n{'
# What a bracket adds to the depth of nesting.
NESTING = np.zeros(256, np.int8)
NESTING[list(b"[{")], NESTING[list(b"]}")] = 1, -1
SPACE = re.compile(rb"(?:\xef\xbb\xbf)?[ \t\r\n]*")
# Bytes read beyond a range at first, for its last element.
BEYOND = 1 << 16


def _escaped(file: BinaryIO, start: int) -> bool:
    """Whether the byte at ``start`` follows an odd number of backslashes."""
    size = 64
    while True:
        low = max(0, start - size)
        file.seek(low)
        before = file.read(start - low)
        run = len(before) - len(before.rstrip(b"\\"))
        if run < len(before) or not low:
            return run % 2 == 1
        size *= 4


def _structure(data: np.ndarray, escaped: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the quotes that are not escaped and of all brackets, and whether each bracket has an odd
    number of quotes before it."""
    quotes = np.flatnonzero(data == QUOTE)
    run, at = np.zeros(len(quotes), np.int64), quotes - 1
    live = (at >= 0) & (data[np.maximum(at, 0)] == BACKSLASH)
    while live.any():
        run[live] += 1
        at[live] -= 1
        live &= (at >= 0) & (data[np.maximum(at, 0)] == BACKSLASH)
    if escaped:
        run[at < 0] += 1
    quotes = quotes[run % 2 == 0]
    brackets = np.flatnonzero(NESTING[data])
    return quotes, brackets, np.searchsorted(quotes, brackets) % 2 == 1


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Quotes, nesting outside and inside of strings if the range begins outside, and line breaks of each range."""
    for batch in batches:
        rows = []
        for path, start, stop in zip(batch["path"], batch["start"], batch["stop"]):
            with open_ranged(path) as file:
                escaped = _escaped(file, start)
                file.seek(start)
                data = np.frombuffer(file.read(stop - start), np.uint8)
            quotes, brackets, odd = _structure(data, escaped)
            nesting = NESTING[data[brackets]].astype(np.int64)
            rows.append((path, start, len(quotes), nesting[~odd].sum(), nesting[odd].sum(), (data == NEWLINE).sum()))
        yield pd.DataFrame(rows, columns=["path", "start", "quotes", "outside", "inside", "lines"])


def _with_beginnings(ranges: DataFrame) -> DataFrame:
    """Add how each range begins: ``in_string``, ``depth`` and ``line``, the number of lines ended before it."""
    large = ranges.where(F.col("length") > F.col("stop") - F.col("start"))
    found = large.mapInPandas(_summaries, "path string, start long, quotes long, outside long, inside long, lines long")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    nesting = F.when(F.col("in_string"), F.col("inside")).otherwise(F.col("outside"))
    begun = (found.withColumn("in_string", F.coalesce(F.sum("quotes").over(before) % 2 == 1, F.lit(False)))
             .select("path", "start", "in_string", F.sum(nesting).over(before).alias("depth"),
                     F.sum("lines").over(before).alias("line")))
    return ranges.join(begun, ["path", "start"], "left").fillna(False, "in_string").fillna(0, ["depth", "line"])


def _follows_well(data: bytes, end: int, at_end: bool) -> bool | None:
    """Whether an element that ended before ``end`` is followed by another or by the end of the array and file.

    None if that needs more data.
    """
    place = SPACE.match(data, end).end()
    if place == len(data):
        return False if at_end else None
    if data[place:place + 1] not in (b",", b"]"):
        return False
    after = SPACE.match(data, place + 1).end()
    if after == len(data) and not at_end:
        return None
    return after == len(data) if data[place:place + 1] == b"]" else data[after:after + 1] == b"{"


def _elements(file: BinaryIO, start: int, stop: int, length: int, in_string: bool, depth: int) -> Iterator[bytes | None]:
    """Elements of an array that begin in a range, and None where the array is broken."""
    escaped, beyond = _escaped(file, start), BEYOND
    while True:
        file.seek(start)
        data = file.read(min(length, stop + beyond) - start)
        at_end = start + len(data) >= length
        values = np.frombuffer(data, np.uint8)
        _, brackets, odd = _structure(values, escaped)
        brackets = brackets[odd == in_string]
        nesting = NESTING[values[brackets]]
        depths = depth + np.cumsum(nesting)
        begins = brackets[(nesting == 1) & (depths == 2)]
        begins = begins[begins < stop - start]
        ends = brackets[(nesting == -1) & (depths == 1)]
        ends = ends[np.searchsorted(ends, begins[0]):] if len(begins) else ends[:0]
        follows = _follows_well(data, int(ends[len(begins) - 1]) + 1, at_end) if 0 < len(begins) <= len(ends) else None
        if at_end or follows is not None or not len(begins):
            break
        beyond *= 4
    if start == 0:
        first = SPACE.match(data, SPACE.match(data).end() + 1).end()
        empty = data[first:first + 1] == b"]" and at_end and SPACE.match(data, first + 1).end() == len(data)
        if data[first:first + 1] not in (b"{", b"") and not empty:
            yield None
    if at_end and (depths[-1] if len(depths) else depth) != 0:
        yield None
    for begin, end in zip(begins.tolist(), ends.tolist()):
        yield data[begin:end + 1] if values[begin] == OPEN_BRACE and _follows_well(data, end + 1, at_end) else None


def _lines(file: BinaryIO, start: int, stop: int, ended: int) -> Iterator[tuple[int, bytes]]:
    """(number, line) for each line that begins in a range, if ``ended`` lines ended before it."""
    file.seek(max(0, start - 1))
    data = file.read(stop - max(0, start - 1))
    if start:
        # The line that the byte before the range belongs to began earlier.
        first = data.find(b"\n") + 1
        if first in (0, len(data)):
            return
        ended += first > 1
        data = data[first:]
    while not data.endswith(b"\n"):
        more = file.read(BEYOND)
        if not more:
            break
        data += more[:more.find(b"\n") + 1 or len(more)]
    yield from enumerate(data.removesuffix(b"\n").split(b"\n"), ended + 1)


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _filing(text: bytes | None) -> tuple | None:
    """The fields of one saved filing, or None if it can't be read."""
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return None
    return tuple(_text(found.get(c)) for c in FILING_COLUMNS) if isinstance(found, dict) else None


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["path", "is_array", "line", "readable", *FILING_COLUMNS]
    nothing = (None,) * len(FILING_COLUMNS)
    for batch in batches:
        for row in batch.itertuples(index=False):
            with open_ranged(row.path) as file:
                head = file.read(BEYOND)
                is_array = head[SPACE.match(head).end():][:1] == b"["
                if is_array:
                    texts = enumerate(_elements(file, row.start, row.stop, row.length, row.in_string, row.depth))
                else:
                    texts = ((n, line) for n, line in _lines(file, row.start, row.stop, row.line) if line.strip())
                out = [(row.path, is_array, n, filing is not None, *(filing or nothing))
                       for n, filing in ((n, _filing(text)) for n, text in texts)]
            yield pd.DataFrame(out, columns=names)


def read_saved_filings(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """(filings, status) of the JSON files below ``path``: a filing's ten fields as text, and a row per file.

    A file holds one array of objects or one object per line. An array that is
    broken anywhere loads nothing; in the other form, every readable line
    loads. The status has path, status ('loaded', 'partly' or 'failed'),
    row_count and bad_lines, the numbers of unreadable lines from 1. A file
    without any filing has failed.
    """
    ensure_checkpoint_dir(spark)
    files = listed_files(spark, path).select("path", "length")
    ranges = _with_beginnings(byte_ranges(files, range_bytes))
    fields = ", ".join(f"{c} string" for c in FILING_COLUMNS)
    # Written once for the rows and the status.
    records = (ranges.mapInPandas(_records, f"path string, is_array boolean, line long, readable boolean, {fields}")
               .checkpoint())
    by_file = records.groupBy("path").agg(
        F.count_if("readable").alias("n"), (F.bool_or("is_array") & F.bool_or(~F.col("readable"))).alias("broken"),
        F.sort_array(F.collect_list(F.when(~F.col("readable") & ~F.col("is_array"), F.col("line").cast("int")))).alias("bad"))
    count = F.when(F.col("broken"), 0).otherwise(F.coalesce("n", F.lit(0)))
    bad = F.coalesce("bad", F.array().cast("array<int>"))
    status = files.join(by_file, "path", "left").select(
        "path", F.when(count == 0, "failed").when(F.size(bad) > 0, "partly").otherwise("loaded").alias("status"),
        count.cast("long").alias("row_count"), bad.alias("bad_lines"))
    broken = by_file.where("broken").select("path")
    return records.where("readable").join(broken, "path", "left_anti").select(*FILING_COLUMNS), status


def filings_json_load(spark: SparkSession, path: str, require_rows: bool = True) -> DataFrame:
    """Saved filings, one JSON array per file or JSON Lines, with dates and times; both forms give the same rows.

    Files and lines that can't be read are logged and change nothing for the
    others. With ``require_rows`` an input without any filing is an error.
    """
    rows, status = read_saved_filings(spark, path)
    bad = status.where((F.col("status") != "loaded"))
    for file in bad.orderBy("path").take(LOGGED_FILES):
        log.warning("saved filings %s %s: %s filings, unreadable lines %s", file.path, file.status, file.row_count,
                    file.bad_lines[:LOGGED_FILES])
    if require_rows and rows.isEmpty():
        raise ValueError(f"no filings in {path}")
    return typed_filings(rows, tokens=False)
