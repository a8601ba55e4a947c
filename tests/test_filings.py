"""Version resolution: amendments, late amendments, null periods, partition independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from yuholake.operators.filings import (annual_filings, latest_report, latest_report_via_versions,
                                        latest_version)
from yuholake.tables import read_table

SCHEMA = ("docID string, edinetCode string, filerName string, docDescription string, "
          "periodStart date, periodEnd date, submitDateTime timestamp_ntz, formCode string, "
          "docTypeCode string, fetchDate date")


def _filing(doc, code, start, end, submitted, amendment=False, desc=None):
    """A made-up annual filing (or amendment) row."""
    return (doc, code, "名前", desc, start, end, submitted, "030001" if amendment else "030000",
            "130" if amendment else "120", submitted.date() if submitted else None)


def test_amendment_replaces_original_and_late_amendment_loses(spark):
    y24, y25 = (dt.date(2024, 4, 1), dt.date(2025, 3, 31)), (dt.date(2025, 4, 1), dt.date(2026, 3, 31))
    rows = [
        _filing("S1", "E1", *y24, dt.datetime(2024, 6, 20)),
        _filing("S2", "E1", *y24, dt.datetime(2024, 9, 1), amendment=True),
        _filing("S3", "E1", *y25, dt.datetime(2025, 6, 20)),
        # A late amendment to the older year.
        _filing("S4", "E1", *y24, dt.datetime(2025, 12, 1), amendment=True),
        _filing("S5", "E2", None, None, dt.datetime(2025, 12, 1), amendment=True,
                desc="訂正報告書(2024/04/01－2025/03/31)"),
        _filing("S6", "E2", *y25, dt.datetime(2025, 6, 20)),
        # Null period end never beats a dated one.
        _filing("S7", "E3", None, None, dt.datetime(2026, 1, 1), amendment=True),
        _filing("S8", "E3", *y24, dt.datetime(2024, 6, 1)),
        # Same submit time: the greater docID wins.
        _filing("S9", "E4", *y25, dt.datetime(2025, 6, 1)),
        _filing("SA", "E4", *y25, dt.datetime(2025, 6, 1)),
        _filing("SB", None, *y25, dt.datetime(2025, 6, 1)),
    ]
    staged = annual_filings(spark.createDataFrame(rows, SCHEMA))
    chosen = {r.edinetCode: r.docID for r in latest_report(staged).collect()}
    assert chosen == {"E1": "S3", "E2": "S6", "E3": "S8", "E4": "SA"}
    versions = {(r.edinetCode, r.periodEnd): r.docID for r in latest_version(staged).collect()}
    assert versions[("E1", y24[1])] == "S4"
    assert versions[("E2", y24[1])] == "S5"


def test_one_window_equals_two_steps(spark, data_root):
    for folder in ("sf0.01", "odd"):
        staged = annual_filings(read_table(spark, data_dir(data_root, folder), "filings"))
        assert_same_rows(latest_report(staged).toPandas(),
                         latest_report_via_versions(staged).toPandas())


def test_independent_of_partitioning(spark, data_root):
    filings = read_table(spark, data_dir(data_root, "odd"), "filings")
    base = latest_report(annual_filings(filings)).toPandas()
    for n in (1, 3, 7):
        shuffled = filings.repartition(n, F.rand(seed=n))
        assert_same_rows(latest_report(annual_filings(shuffled)).toPandas(), base)
