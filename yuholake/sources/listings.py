"""Landed daily listing responses: one JSON body per landed file.

A body is an object with ``metadata`` and a ``results`` array of entries.
Parsing is ``from_json`` with a fixed schema (JVM-side, no Python), and the
array is flattened with ``posexplode`` so each entry keeps its 1-based
position in its listing.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Entry fields read from a listing, all as text.
ENTRY_FIELDS = ["docID", "edinetCode", "filerName", "docDescription", "periodStart",
                "periodEnd", "submitDateTime", "ordinanceCode", "formCode", "docTypeCode",
                "csvFlag"]
LISTING_SCHEMA = StructType([
    StructField("results", ArrayType(StructType([StructField(f, StringType()) for f in ENTRY_FIELDS])))
])


ENTRY_SCHEMA = LISTING_SCHEMA["results"].dataType.elementType
RAW_LISTING_SCHEMA = StructType([StructField("results", ArrayType(StringType()))])


def parsed_body(schema: StructType) -> Column:
    """The body as ``schema``, or null unless it is one JSON value and nothing else.

    Spark ignores what follows a JSON value; as the only element of an array it cannot.
    """
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), ArrayType(schema))
    return F.when(F.size(whole) == 1, whole[0])


def listing_scan(responses: DataFrame, strict: bool = False) -> DataFrame:
    """One row per listed entry: path, fetch_date, position and the eleven fields.

    A body that does not parse, or has no ``results`` array, gives no rows. A
    day fetched twice gives its entries twice. Absent keys and JSON nulls read
    as null; text is kept exactly. With ``strict`` a ``missing_keys`` column
    lists the read fields an entry lacks altogether (as opposed to holding a
    JSON null), for :func:`require_complete_entries`.
    """
    if not strict:
        parsed = responses.select("path", "fetch_date",
                                  parsed_body(LISTING_SCHEMA).alias("_body"))
        entries = parsed.select("path", "fetch_date",
                                F.posexplode("_body.results").alias("_pos", "_entry"))
        return entries.select("path", "fetch_date",
                              (F.col("_pos") + 1).cast("int").alias("position"),
                              *[F.col("_entry")[f].alias(f) for f in ENTRY_FIELDS])
    parsed = responses.select("path", "fetch_date",
                              parsed_body(RAW_LISTING_SCHEMA).alias("_body"))
    raw = parsed.select("path", "fetch_date", F.posexplode("_body.results").alias("_pos", "_raw"))
    entry = F.from_json("_raw", ENTRY_SCHEMA)
    present = F.coalesce(F.json_object_keys("_raw"), F.array().cast("array<string>"))
    missing = F.array_except(F.array(*[F.lit(f) for f in ENTRY_FIELDS]), present)
    return raw.select("path", "fetch_date", (F.col("_pos") + 1).cast("int").alias("position"),
                      *[entry[f].alias(f) for f in ENTRY_FIELDS], missing.alias("missing_keys"))


def require_complete_entries(entries: DataFrame) -> DataFrame:
    """Raise ``ValueError`` if any strict-scan entry lacks a field the filter reads."""
    bad = entries.where(F.size("missing_keys") > 0).select("path", "position", "missing_keys")
    first = bad.first()
    if first is not None:
        raise ValueError(f"listing entry {first.path}#{first.position} lacks "
                         f"{', '.join(first.missing_keys)}")
    return entries.drop("missing_keys")


def window_bounds(start: str, days: int, today: str | dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of a listing window: start .. min(start + days - 1, today).

    Raises ``ValueError`` for a start that is not a yyyy-MM-dd date or for
    ``days <= 0``. A start after today gives a last day before the first, an
    empty window.
    """
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(start)):
        raise ValueError(f"start is not a yyyy-MM-dd date: {start!r}")
    first = dt.date.fromisoformat(start) if isinstance(start, str) else start
    if not isinstance(days, int) or days <= 0:
        raise ValueError(f"days must be a positive integer, got {days!r}")
    last_day = dt.date.fromisoformat(today) if isinstance(today, str) else today
    return first, min(first + dt.timedelta(days=days - 1), last_day)


def tokyo_yesterday(now: dt.datetime | None = None) -> dt.date:
    """The day before today in Japan (UTC+9), the default day of a daily run."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return (now.astimezone(dt.timezone(dt.timedelta(hours=9))) - dt.timedelta(days=1)).date()


def responses_in_window(responses: DataFrame, start: str, days: int,
                        today: str | dt.date) -> DataFrame:
    """Responses whose fetch day lies in the window; the filter reaches the scan."""
    first, last = window_bounds(start, days, today)
    return responses.where(F.col("fetch_date").between(F.lit(first), F.lit(last)))


def listing_window(responses: DataFrame, start: str, days: int,
                   today: str | dt.date) -> DataFrame:
    """Listing entries of the days in the window (see :func:`window_bounds`)."""
    return listing_scan(responses_in_window(responses, start, days, today))
