"""Column expressions: integer reading, period backfill, growth measures, labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from yuholake.functions.values import (integer_reading, is_number_text, size_band, yen_label)
from yuholake.operators.filings import period_backfill
from yuholake.operators.revenue import with_growth_measures
from yuholake.operators.screens import screen_counts


def test_integer_reading(spark):
    cases = [("12", 12), (" 12 ", 12), ("12.5", 13), ("-12.5", -13), ("12.49", 12), ("+7", 7),
             ("12.", 12), ("1,000", None), ("－", None), ("１２", None), ("1e3", None),
             ("abc", None), (None, None), ("99999999999999999999", None)]
    df = spark.createDataFrame(cases, "t string, expected long")
    got = df.select("expected", integer_reading(F.col("t")).alias("n")).collect()
    assert [r.n for r in got] == [r.expected for r in got]


def test_number_text(spark):
    cases = [("1.5", True), ("-2", True), (" 3e5 ", True), (".5", True), ("1,234", False),
             ("１", False), ("－", False), ("", False), ("1d", False)]
    df = spark.createDataFrame(cases, "t string, expected boolean")
    got = df.select("expected", is_number_text(F.col("t")).alias("b")).collect()
    assert [r.b for r in got] == [r.expected for r in got]


def test_period_backfill(spark):
    rows = [
        ("full-width hyphen", "報告書(2025/01/01－2025/12/31)", None, None,
         dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
        ("ascii hyphen", "報告書(2025/01/01-2025/12/31)", None, None, None, None),
        ("impossible date", "報告書(2025/02/30－2025/12/31)", None, None, None, dt.date(2025, 12, 31)),
        ("existing wins", "報告書(2025/01/01－2025/12/31)", dt.date(2024, 4, 1), None,
         dt.date(2024, 4, 1), dt.date(2025, 12, 31)),
        ("no period", "臨時報告書", None, None, None, None),
        ("null description", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "case string, docDescription string, periodStart date, "
                                     "periodEnd date, exp_start date, exp_end date")
    for r in period_backfill(df).collect():
        assert (r.periodStart, r.periodEnd) == (r.exp_start, r.exp_end), r.case


# Sales from four years ago to now, in millions of yen, and the expected measures.
GROWTH_CASES = [
    ((100, 200, 400, 800, 1600), 1.0, 15.0, 1.0, True, True, {"one_year", "four_year_total",
                                                               "four_year_cagr", "strict"}),
    ((100, 300, 250, 800, 1600), 1.0, 15.0, 1.0, True, False, {"one_year", "four_year_total",
                                                                "four_year_cagr"}),
    ((50, 100, 200, 400, 800), 1.0, 15.0, 1.0, True, True, {"one_year"}),
    ((100, 100, 100, 100, 140), 0.4, 0.4, 0.087757, False, False, {"one_year", "four_year_total"}),
    ((100, 140, 196, 274.4, 384.16), 0.4, 2.8416, 0.3999999999999999, True, True,
     {"one_year", "four_year_total"}),
    ((0, 10, 20, 0, 30), None, None, None, False, False, set()),
    ((-100, -50, -20, -10, -30), 2.0, -0.7, None, False, False, {"one_year"}),
    ((100, 80, 60, 40, 0), -1.0, -1.0, None, False, False, set()),
    ((None, None, None, None, None), None, None, None, False, False, set()),
    ((1090, None, None, None, 34570), None, 30.715596, 1.373112, False, False,
     {"four_year_total", "four_year_cagr"}),
]


@pytest.mark.parametrize("case", GROWTH_CASES, ids=[str(c[0]) for c in GROWTH_CASES])
def test_growth_measures(spark, case):
    sales, one, four, cagr, two_streak, four_streak, screens = case
    million = 1_000_000
    vals = [None if v is None else int(round(v * million)) for v in sales]
    row = {"docID": "D", "edinetCode": "E", "sales_5_years_ago": None,
           "sales_4_years_ago": vals[0], "sales_3_years_ago": vals[1],
           "sales_2_years_ago": vals[2], "previous_sales": vals[3], "current_sales": vals[4]}
    df = spark.createDataFrame([row], "docID string, edinetCode string, sales_5_years_ago long, "
                                      "sales_4_years_ago long, sales_3_years_ago long, "
                                      "sales_2_years_ago long, previous_sales long, current_sales long")
    got = with_growth_measures(df).first()
    for actual, expected in [(got.one_year_growth_rate, one),
                             (got.four_year_total_growth_rate, four), (got.four_year_cagr, cagr)]:
        if expected is None:
            assert actual is None
        else:
            assert actual == pytest.approx(expected, abs=1e-6)
    assert got.two_year_consecutive_growth is two_streak
    assert got.four_year_consecutive_growth is four_streak
    counts = {r.metric: r.company_count for r in
              screen_counts(with_growth_measures(df).withColumn("industry", F.lit(None))).collect()}
    assert {m for m, n in counts.items() if n} == screens


def test_exact_forty_percent_compounded_fails(spark):
    df = spark.createDataFrame([(10000, 38416)], "b long, c long")
    from yuholake.functions.values import compound_growth
    v = df.select(compound_growth(F.col("c"), F.col("b"), 4).alias("v")).first().v
    assert v < 0.40


def test_size_band_edges_and_labels(spark):
    edges = [999_999_999, 1_000_000_000, 9_999_999_999, 10_000_000_000, 99_999_999_999,
             100_000_000_000, 299_999_999_999, 300_000_000_000, None]
    expected = ["10億円未満", "10億〜100億円", "10億〜100億円", "100億〜1,000億円",
                "100億〜1,000億円", "1,000億〜3,000億円", "1,000億〜3,000億円", "3,000億円以上", None]
    df = spark.createDataFrame([(e,) for e in edges], "s long")
    got = [r.b for r in df.select(size_band(F.col("s")).alias("b")).collect()]
    assert got == expected
    labels = spark.createDataFrame([(250_000_000,), (350_000_000,), (1_090_000_000,),
                                    (2_500_000_000_000,), (None,)], "s long")
    got = [r.l for r in labels.select(yen_label(F.col("s")).alias("l")).collect()]
    assert got == ["2億円", "4億円", "11億円", "2兆円", None]
