"""Reports and checks on small tables where the right answer is not empty."""

from __future__ import annotations

import math

from yuholake.operators import figures, filings, listings, peers, quality, reports, revenue
from yuholake.tables import FACT_COLUMNS, FILING_COLUMNS


def _screen(spark, rows):
    return spark.createDataFrame(rows, "edinetCode string, industry string, four_year_cagr double")


def test_industries_by_mean_cagr_and_share(spark):
    screen = _screen(spark, [("1", "b", 0.5), ("2", "b", 0.7), ("3", "a", 0.6), ("4", "a", 0.6), ("5", "c", 0.9),
                             ("6", None, 0.9), ("7", None, 0.9)])
    got = [(r.industry, r.company_count, round(r.avg_cagr_percent, 6)) for r in reports.industry_avg_cagr(screen).collect()]
    assert got == [("a", 2, 60.0), ("b", 2, 60.0)]
    sixteen = _screen(spark, [(str(i), "a" if i else None, 0.5) for i in range(16)])
    assert {r.industry: r.share_percent for r in reports.industry_share(sixteen).collect()} == {"不明": 6.2, "a": 93.8}


def test_close_growth_rates_keep_their_order(spark):
    rates = [0.7]
    while len(rates) < 400:
        rates.append(math.nextafter(rates[-1], 1))
    screen = spark.createDataFrame([(f"E{i:03d}", "x", r) for i, r in enumerate(rates)],
                                   "edinetCode string, filerName string, four_year_cagr double")
    ranked = reports.cagr_ranking(screen).orderBy("rank").collect()
    assert [r.edinetCode for r in ranked] == [f"E{i:03d}" for i in range(399, -1, -1)]


def _filings(spark, rows):
    types = {"periodStart": "date", "periodEnd": "date", "submitDateTime": "timestamp_ntz", "fetchDate": "date"}
    full = [tuple(({c: None for c in FILING_COLUMNS} | {"docTypeCode": "120", "formCode": "030000"} | r).values()) for r in rows]
    text = spark.createDataFrame(full, ", ".join(f"{c} string" for c in FILING_COLUMNS))
    return text.select(*[text[c].cast(types.get(c, "string")).alias(c) for c in FILING_COLUMNS])


def _facts(spark, rows):
    keys = ("docID", "element_id", "context_id", "value_text", "item_name")
    full = [tuple(({c: None for c in FACT_COLUMNS} | dict(zip(keys, r))).values()) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in FACT_COLUMNS))


def test_periods_that_stay_missing(spark):
    table = _filings(spark, [{"docID": "1", "edinetCode": "E1", "docDescription": "(2025/01/01-2025/12/31)"},
                             {"docID": "2", "edinetCode": "E2", "docDescription": "(2025/02/30－2025/12/31)"},
                             {"docID": "3", "edinetCode": "E3", "docDescription": "(2025/01/01－2025/12/31)"}])
    missing = filings.missing_periods(filings.latest_report(filings.annual_filings(table)))
    assert {(r.docID, str(r.periodEnd)) for r in missing.collect()} == {("1", "None"), ("2", "2025-12-31")}


def test_planted_repeats_are_found(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "docID string")
    assert [tuple(r) for r in quality.check_unique(df, "docID").collect()] == [("a", 2)]


def test_sales_restated_and_changed_back(spark):
    element = revenue.NET_SALES_ELEMENT
    table = _filings(spark, [
        {"docID": d, "edinetCode": "E1", "periodEnd": end, "submitDateTime": f"{sent} 09:00:00"}
        for d, end, sent in (("1", "2024-02-29", "2024-05-01"), ("2", "2025-02-28", "2025-05-01"), ("3", "2025-02-28", "2025-08-01"))])
    facts = _facts(spark, [("1", element, "CurrentYearDuration", "100"), ("2", element, "Prior1YearDuration", "110"),
                           ("2", element, "CurrentYearDuration", "5"), ("3", element, "CurrentYearDuration", "5"),
                           ("1", element, "Prior1YearDuration", "7"), ("2", element, "Prior2YearDuration", "8"),
                           ("3", element, "Prior2YearDuration", "7")])
    assert [tuple(r) for r in revenue.restated_sales(table, facts).collect()] == [("E1", "2024-02", "1", 100, "2", 110, 10)]


def test_trend_keeps_plain_numbers_only(spark):
    latest = _filings(spark, [{"docID": "1", "edinetCode": "E1", "periodEnd": "2025-12-31"}])
    element = "x:EquitySummaryOfBusinessResults"
    facts = _facts(spark, [("1", element, "CurrentYearInstant", " 12.5 "), ("1", element, "CurrentYearInstant", "3"),
                           ("1", element, "Prior1YearInstant", "10"), ("1", element, "Prior2YearInstant", "1,234"),
                           ("1", element, "Prior3YearInstant", "0\n"), ("1", element, "Prior1YearDuration", "4"),
                           ("1", element, "Prior1YearInstant_Member", "99")])
    got = {r.context_id: (r.fiscal_year, r.value, r.growth_rate) for r in figures.company_financial_trend(latest, facts).collect()}
    assert got == {"CurrentYearInstant": (2025, 12.5, 0.25), "Prior1YearInstant": (2024, 10.0, None),
                   "Prior1YearDuration": (2024, 4.0, None)}


def _sales(doc, now, before):
    element = revenue.NET_SALES_ELEMENT
    return [(doc, element, "CurrentYearDuration", str(now)), (doc, element, "Prior4YearDuration", str(before))]


def test_a_company_enters_and_leaves_the_screen(spark):
    big = 10 ** 9
    table = _filings(spark, [
        {"docID": d, "edinetCode": "E1", "periodEnd": end, "submitDateTime": f"{sent} 09:00:00"} for d, end, sent in (
            ("1", "2023-03-31", "2023-06-01"), ("2", "2024-03-31", "2024-06-01"), ("3", "2023-03-31", "2024-07-01"),
            ("4", "2024-03-31", "2024-08-01"), ("4", "2024-03-31", "2024-08-01"), ("5", None, "2024-09-01"))])
    # The amendment of an older year (3) and the report without a period (5) never displace the newest year.
    facts = _facts(spark, _sales("1", 2 * big, big) + _sales("2", 9 * big, big) + _sales("3", big, big)
                   + _sales("4", big, big) * 2 + _sales("5", 99 * big, big))
    got = [(str(r.submitDateTime)[:10], r.event, r.docID) for r in
           peers.screen_history(table, facts).orderBy("submitDateTime").collect()]
    assert got == [("2024-06-01", "entered", "2"), ("2024-08-01", "left", "4")]


def test_segments_add_up_to_their_growth(spark):
    latest = _filings(spark, [{"docID": "1", "edinetCode": "E1"}])
    name = "Duration_jpcrp030000-asr_E1-000:{}ReportableSegmentsMember"
    rows = [("A", "CurrentYear", "130"), ("A", "Prior1Year", "100"), ("B", "CurrentYear", "80"), ("B", "Prior1Year", "100"),
            ("B", "Prior1Year", "-5"), ("C", "CurrentYear", "40"), ("D", "Prior1Year", "900"), ("E", "CurrentYear", "－")]
    facts = _facts(spark, [("1", "x:Sales", year + name.format(s), v) for s, year, v in rows]
                   + [("1", "x:Sales", "CurrentYearDuration_NonConsolidatedMember", "7")])
    got = {r.segment.split(":")[1][0]: (r.change, r.growth_rate, r.contribution) for r in
           peers.segment_growth(latest, facts).collect()}
    assert got == {"A": (30, 0.3, 0.15), "B": (-20, -0.2, -0.1), "C": (None,) * 3, "D": (None,) * 3}


def test_peers_and_odds(spark):
    rows = [("1", "a", 0.5, 10 ** 9, 30), ("2", "a", 0.1, 10 ** 9, 10), ("3", "a", 0.1, 10 ** 10, 60), ("4", None, 0.9, 10 ** 9, 5),
            ("5", "b", None, 10 ** 9, 5), ("6", "a", 0.3, 5, 100)]
    mart = spark.createDataFrame([(c, c, *r) for c, *r in rows], "edinetCode string, filerName string, industry string, "
                                 "four_year_cagr double, sales_4_years_ago long, current_sales long")
    got = {r.edinetCode: (r.peer_count, r.cagr_rank, r.sales_rank, r.median_cagr, r.sales_share)
           for r in peers.peer_comparison(mart).collect()}
    assert got == {"1": (4, 1, 3, 0.2, 0.15), "2": (4, 3, 4, 0.2, 0.05), "3": (4, 3, 2, 0.2, 0.3), "6": (4, 2, 1, 0.2, 0.5)}
    odds = {(r.industry, r.size_band): (r.company_count, r.high_growth_count) for r in peers.high_growth_odds(mart).collect()}
    assert odds[None, None] == (4, 2) and odds["a", None] == (3, 1) and odds["不明", None] == (1, 1) and len(odds) == 8
    assert peers.high_growth_odds(mart.limit(0)).collect() == []


def test_days_whose_listing_is_missing_or_broken(spark):
    # Listing bodies are made up for the test.
    good, bad = '{"results": []}', '{"results": '
    rows = [("a", "2026-01-01", "2026-01-02", good), ("b", "2026-01-02", "2026-01-03", bad), ("c", "2026-01-02", "2026-01-04", good),
            ("d", "2026-01-03", "2026-01-04", good), ("e", "2026-01-03", "2026-01-05", '{"x": 1}'), ("f", "2026-01-03", "2026-01-05", good)]
    table = spark.createDataFrame(rows, "path string, fetch_date string, fetched_at string, body string").selectExpr(
        "path", "date(fetch_date) fetch_date", "cast(fetched_at as timestamp_ntz) fetched_at", "body")
    got = {str(r.day): (r.reason, str(r.last_run), r.unreadable_paths) for r in
           listings.listing_days_to_refetch(spark, table, "2026-01-01", 9, "2026-01-04").collect()}
    assert got == {"2026-01-03": ("unreadable", "2026-01-05", ["e"]), "2026-01-04": ("missing", "None", [])}
