"""Listing responses: parsing, windows, classification, ingestion de-duplication, intake."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from yuholake.operators.listings import classify_filings, daily_intake, ingest_dedup
from yuholake.sources.listings import listing_scan, listing_window, window_bounds

SCHEMA = "path string, fetch_date date, fetched_at timestamp_ntz, http_status int, body string"


def _entry(doc, code="E1", form="030000", doc_type="120", csv="1", submitted="2026-06-01 10:00",
           start="2025-04-01", end="2026-03-31", ordinance="010"):
    return {"seqNumber": 1, "docID": doc, "edinetCode": code, "filerName": "見本株式会社",
            "ordinanceCode": ordinance, "formCode": form, "docTypeCode": doc_type,
            "periodStart": start, "periodEnd": end, "submitDateTime": submitted,
            "docDescription": "有価証券報告書", "csvFlag": csv}


def _response(path, day, entries=None, body=None):
    # Listing bodies below are made up for the test.
    text = body if body is not None else json.dumps({"metadata": {"status": "200"},
                                                     "results": entries}, ensure_ascii=False)
    d = dt.date.fromisoformat(day)
    return (path, d, dt.datetime.combine(d, dt.time(3)), 200, text)


def test_scan_skips_bad_bodies_and_keeps_positions(spark):
    rows = [
        _response("a", "2026-06-01", [_entry("S1"), _entry("S2")]),
        _response("b", "2026-06-01", body='{"results": [{"docID": "S3"'),  # truncated
        _response("c", "2026-06-02", body='{"metadata": {"status": "404"}}'),
        _response("d", "2026-06-02", []),
        _response("e", "2026-06-03", [{"docID": "S4", "filerName": "ｆｕｌｌ　ｗｉｄｔｈ"}]),
    ]
    got = listing_scan(spark.createDataFrame(rows, SCHEMA)).orderBy("path", "position").collect()
    assert [(r.path, r.position, r.docID) for r in got] == [("a", 1, "S1"), ("a", 2, "S2"),
                                                            ("e", 1, "S4")]
    assert got[2].filerName == "ｆｕｌｌ　ｗｉｄｔｈ" and got[2].edinetCode is None


def test_window_bounds():
    assert window_bounds("2026-06-15", 3, "2026-06-16") == (dt.date(2026, 6, 15), dt.date(2026, 6, 16))
    first, last = window_bounds("2026-06-20", 3, "2026-06-16")
    assert first > last
    for bad in [("2026-13-01", 1), ("20260601", 1), ("2026-06-01", 0), ("2026-06-01", -2)]:
        with pytest.raises(ValueError):
            window_bounds(bad[0], bad[1], "2026-06-16")


def test_window_and_classification(spark):
    rows = [
        _response("a", "2026-06-15", [_entry("S1"), _entry("S2", form="030001", doc_type="130")]),
        _response("b", "2026-06-16", [_entry("S3", csv="0"),
                                      _entry("S4", form="030001", doc_type="130", csv="0"),
                                      _entry("S5", form="030001", doc_type="120"),
                                      _entry("S6", doc_type="140")]),
        _response("c", "2026-06-17", [_entry("S7")]),
    ]
    responses = spark.createDataFrame(rows, SCHEMA)
    window = listing_window(responses, "2026-06-15", 3, "2026-06-16")
    assert sorted(r.docID for r in window.collect()) == ["S1", "S2", "S3", "S4", "S5", "S6"]
    kinds = {r.docID: r.kind for r in classify_filings(window).collect()}
    assert kinds == {"S1": "original", "S2": "amendment", "S4": "amendment"}


def test_ingest_dedup_ties_and_null_periods(spark):
    rows = [
        _response("a", "2026-06-01", [_entry("S2", form="030001", doc_type="130"), _entry("S1")]),
        # Two null-period amendments for different years collapse to one.
        _response("b", "2026-06-02", [
            _entry("S3", form="030001", doc_type="130", start=None, end=None,
                   submitted="2026-06-02 09:00"),
            _entry("S4", form="030001", doc_type="130", start=None, end=None,
                   submitted="2026-06-02 10:00")]),
        # The same day fetched again: its entries come twice, one is kept.
        _response("c", "2026-06-02", [_entry("S4", form="030001", doc_type="130", start=None,
                                             end=None, submitted="2026-06-02 10:00")]),
    ]
    kept = ingest_dedup(classify_filings(listing_scan(spark.createDataFrame(rows, SCHEMA))))
    got = {(r.periodStart, r.periodEnd): r.docID for r in kept.collect()}
    assert got == {("2025-04-01", "2026-03-31"): "S1", (None, None): "S4"}


def test_daily_intake_counts_empty_days(spark):
    rows = [_response("a", "2026-06-01", [_entry("S1"), _entry("S2", doc_type="140")]),
            _response("b", "2026-06-03", [_entry("S3")]),
            _response("c", "2026-06-03", body="not json")]
    got = daily_intake(spark, spark.createDataFrame(rows, SCHEMA), "2026-06-01", 4,
                       "2026-06-30").orderBy("day").collect()
    assert [(r.entries, r.empty_day, r.originals, r.running_originals) for r in got] == [
        (2, False, 1, 1), (0, True, 0, 1), (1, False, 1, 2), (0, True, 0, 2)]
    assert daily_intake(spark, spark.createDataFrame(rows, SCHEMA), "2026-07-01", 4,
                        "2026-06-30").count() == 0


def test_strict_scan_tells_absent_from_null(spark):
    from yuholake.sources.listings import require_complete_entries

    complete = _entry("S1")
    with_null = dict(_entry("S2"), periodStart=None)
    lacking = {k: v for k, v in _entry("S3").items() if k != "csvFlag"}
    rows = [_response("a", "2026-06-01", [complete, with_null]), _response("b", "2026-06-02", [lacking])]
    strict = listing_scan(spark.createDataFrame(rows, SCHEMA), strict=True)
    got = {r.docID: (r.periodStart, r.missing_keys) for r in strict.collect()}
    assert got == {"S1": ("2025-04-01", []), "S2": (None, []), "S3": ("2025-04-01", ["csvFlag"])}
    require_complete_entries(strict.where("path = 'a'"))
    with pytest.raises(ValueError, match="csvFlag"):
        require_complete_entries(strict)


def test_strict_daily_run_rejects_incomplete_entries(spark):
    import tempfile

    from yuholake.jobs.ingest import run_daily_ingest

    lacking = {k: v for k, v in _entry("S3").items() if k != "ordinanceCode"}
    rows = [_response("a", "2026-06-01", [_entry("S1"), lacking])]
    responses = spark.createDataFrame(rows, SCHEMA)
    out = tempfile.mkdtemp(prefix="daily-")
    kept = run_daily_ingest(spark, responses, out + "/lenient", "2026-06-01", 1, "2026-06-30")
    assert [r.docID for r in kept.collect()] == ["S1"]
    with pytest.raises(ValueError, match="ordinanceCode"):
        run_daily_ingest(spark, responses, out + "/strict", "2026-06-01", 1, "2026-06-30", strict=True)
    empty = run_daily_ingest(spark, responses, out + "/none", "2026-07-01", 1, "2026-07-30")
    assert empty.count() == 0
    import os
    assert not os.path.exists(out + "/none")
