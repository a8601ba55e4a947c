"""Mart-level laws: screen nesting, rankings, medians, incremental upsert, plan shape."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from yuholake.jobs import growth
from yuholake.operators import reports, screens
from yuholake.operators.ranking import global_row_number
from yuholake.plans import mart as mart_plan
from yuholake.plans.mart import mart_stages, stages_from_series
from yuholake.plans.upsert import keep_series, upsert_mart
from yuholake.sinks.tables import table_refresh
from yuholake.tables import read_table


def _raw(spark, path):
    return [read_table(spark, path, t) for t in ("filings", "facts", "companies")]


def test_screens_nest(spark, data_root):
    mart = growth.mart(spark, data_dir(data_root, "sf0.01")).cache()
    total = {r.edinetCode for r in screens.screen_four_year_total(mart).collect()}
    cagr = {r.edinetCode for r in screens.screen_cagr(mart).collect()}
    strict = {r.edinetCode for r in screens.screen_strict(mart).collect()}
    assert strict <= cagr <= total
    assert mart.count() == mart.select("edinetCode").distinct().count()
    mart.unpersist()


def test_global_row_number_matches_sort(spark):
    rows = [(f"E{i % 97:05d}", float(i % 13)) for i in range(500)]
    df = spark.createDataFrame(rows, "code string, v double").dropDuplicates(["code"])
    ranked = global_row_number(df, [F.desc("v"), F.asc("code")], partitions=5).toPandas()
    expected = df.toPandas().sort_values(["v", "code"], ascending=[False, True]).reset_index(drop=True)
    expected["rank"] = range(1, len(expected) + 1)
    got = ranked.sort_values("rank").reset_index(drop=True)
    assert list(got["code"]) == list(expected["code"])
    assert list(got["rank"]) == list(expected["rank"])


def test_median_within_rank_tolerance(spark, data_root):
    mart = growth.mart(spark, data_dir(data_root, "sf0.1"))
    got = {r.industry: (r.company_count, r.median_cagr)
           for r in reports.industry_cagr_median(mart).collect()}
    pdf = mart.select("industry", "four_year_cagr").toPandas().dropna(subset=["four_year_cagr"])
    pdf["industry"] = pdf["industry"].fillna("不明")
    for industry, grp in pdf.groupby("industry"):
        values = sorted(grp["four_year_cagr"])
        n = len(values)
        count, median = got[industry]
        assert count == n
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)


def test_sales_increase_ranking_brute_force(spark, data_root):
    mart = growth.mart(spark, data_dir(data_root, "odd"))
    got = reports.sales_increase_ranking(mart).toPandas().sort_values("rank")
    pdf = mart.select("edinetCode", "current_sales", "sales_4_years_ago").toPandas().dropna()
    pdf["increase"] = pdf["current_sales"].astype("int64") - pdf["sales_4_years_ago"].astype("int64")
    pdf = pdf.sort_values(["increase", "edinetCode"], ascending=[False, True])
    assert list(got["edinetCode"]) == list(pdf["edinetCode"])
    assert list(got["rank"]) == list(range(1, len(pdf) + 1))


def test_upsert_equals_rebuild(spark, data_root):
    for folder in ("sf0.01", "odd"):
        filings, facts, companies = _raw(spark, data_dir(data_root, folder))
        full = mart_stages(filings, facts, companies)["mart"].toPandas()
        times = sorted(r.loaded_at for r in filings.select("loaded_at").distinct().collect())
        for since in (times[0], times[len(times) // 2], times[-1] - dt.timedelta(seconds=1)):
            upto = F.col("loaded_at") <= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
            root = tempfile.mkdtemp(prefix="mart-")
            table, series = root + "/growth_mart", root + "/series"
            first = table_refresh(stages_from_series(filings.where(upto), keep_series(facts.where(upto), series),
                                                     companies.where(upto))["mart"], table)
            # The merge is given the new facts alone: it needs no others.
            new = facts.where(~upto)
            merged = upsert_mart(first, filings, new, companies, since, table, series)
            assert_same_rows(merged.toPandas(), full)
            again = upsert_mart(merged, filings, new, companies, since, table, series)
            assert_same_rows(again.toPandas(), full)


def test_mart_build_counts_its_violations(spark, tmp_path, monkeypatch):
    schema = "edinetCode string, docID string"
    rows = spark.createDataFrame([("E1", "S1"), (None, "S2"), ("E3", "S3"), ("E4", "S3")], schema)
    monkeypatch.setattr(mart_plan, "mart_stages", lambda *_: {"mart": rows})
    build = mart_plan.build_growth_mart(spark, None, None, None, str(tmp_path / "mart"))
    assert build.not_null.first().violations == 1
    assert [tuple(r) for r in build.unique.collect()] == [("S3", 2)]
    with pytest.raises(mart_plan.DataQualityError, match="edinetCode"):
        mart_plan.build_growth_mart(spark, None, None, None, str(tmp_path / "mart"), fail_on_violation=True)


def test_plan_pushes_sales_filter_and_stays_in_jvm(spark, data_root):
    mart = growth.mart(spark, data_dir(data_root, "sf0.01"))
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "NetSalesSummaryOfBusinessResults" in plan and "PushedFilters" in plan
    assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "BatchEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_flagship_sizes_consistent(spark, data_root):
    path = data_dir(data_root, "sf0.01")
    flagship = growth.high_growth_companies(spark, path).toPandas()
    counts = {r.metric: r.company_count for r in growth.screen_counts(spark, path).collect()}
    assert len(flagship) == counts["four_year_cagr"]
    assert flagship["four_year_cagr"].is_monotonic_decreasing
    assert isinstance(flagship, pd.DataFrame)


def test_laws_idempotence_repeats_and_row_counts(spark, data_root):
    from yuholake.operators.filings import annual_filings, latest_report, latest_version
    from yuholake.operators.growth import growth_analysis
    from yuholake.operators.revenue import revenue_pivot, revenue_series

    path = data_dir(data_root, "odd")
    filings, facts, _ = _raw(spark, path)
    staged = annual_filings(filings)
    latest = latest_report(staged)
    assert_same_rows(latest_report(latest).toPandas(), latest.toPandas())
    versions = latest_version(staged)
    assert_same_rows(latest_version(versions).toPandas(), versions.toPandas())
    assert_same_rows(revenue_pivot(facts.unionByName(facts)).toPandas(), revenue_pivot(facts).toPandas())
    assert growth_analysis(latest, revenue_series(facts)).count() == latest.count()
