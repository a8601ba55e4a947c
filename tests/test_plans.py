"""Plan shapes that the design relies on at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from yuholake.jobs import growth, ingest, quality
from yuholake.operators import quality as operators
from yuholake.operators.ranking import global_row_number
from yuholake.tables import FACT_COLUMNS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_aggregations_combine_map_side(spark, data_root):
    path = data_dir(data_root, "sf0.01")
    for df in (growth.revenue_pivot(spark, path), quality.distinct_facts(spark, path),
               quality.facts_per_document(spark, path), quality.duplicate_fact_keys(spark, path)):
        plan = _plan(df)
        partial = plan.rfind("HashAggregate")
        exchange = plan.rfind("Exchange hashpartitioning")
        # The partial aggregate sits below (after, in the printed tree) the shuffle.
        assert exchange != -1 and partial > exchange, plan


def test_only_repeated_hashes_reach_the_grouping_of_texts(spark, data_root):
    plan = _plan(quality.duplicate_fact_keys(spark, data_dir(data_root, "sf0.01")))
    assert plan.count("LeftSemi") == 1 and plan.rfind("HashAggregate") < plan.find("LeftSemi"), plan


def test_top_one_windows_limit_before_the_shuffle(spark, data_root):
    path = data_dir(data_root, "sf0.01")
    for df in (growth.latest_report(spark, path), growth.company_newest_snapshot(spark, path),
               ingest.ingest_dedup(spark, path)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and plan.count("WindowGroupLimit") >= 2, plan


def test_rankings_are_spread_by_range(spark):
    ranked = global_row_number(spark.range(10_000), [F.asc("id")], partitions=4).withColumn("part", F.spark_partition_id())
    ranges = ranked.groupBy("part").agg(F.min("rank").alias("low"), F.max("rank").alias("high"), F.count("*").alias("n"))
    found = sorted(ranges.collect(), key=lambda r: r.low)
    assert len(found) == 4 and all(r.high - r.low + 1 == r.n for r in found)


def test_listing_window_filter_reaches_the_scan(spark, data_root):
    plan = _plan(ingest.listing_window(spark, data_dir(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(fetch_date), GreaterThanOrEqual(fetch_date" in plan


def test_checks_group_by_digests_instead_of_texts(spark, data_root):
    path = data_dir(data_root, "sf0.01")
    for job in (quality.null_profile, quality.non_numeric_values, quality.duplicate_fact_rows_before_after,
                quality.duplicate_fact_values):
        plan = job(spark, path)._jdf.queryExecution().optimizedPlan().toString()
        scan = next((line for line in plan.splitlines() if "Relation" in line and "value_text" in line), None)
        # Texts are read, but whatever groups all facts does not hold them.
        groups = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert scan and groups
        assert not any(re.search(r"\bvalue_text#", line.split("]")[0]) for line in groups), plan


def test_texts_that_differ_late_or_by_column_are_told_apart(spark):
    # Facts made up for the test: equal beginnings beyond the length that lists are first sorted by.
    start = "同" * 100
    texts = [start + str(i) for i in range(30)] + [start + "7"] * 2 + ["", None, "12", "-"]
    rows = [(f"D{i}", "e", "a", "b", None, None, None, None, "JPY", t) for i, t in enumerate(texts)]
    rows += [("D0", "e", "ab", "", None, None, None, None, "JPY", start + "0")]
    facts = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FACT_COLUMNS))
    got = [(r.value_text, r.row_count) for r in operators.non_numeric_values(facts, n=5).collect()]
    assert got == [(start + "7", 3), (start + "0", 2), ("", 1), ("-", 1), (start + "1", 1)]
    assert operators.null_profile(facts).first().total_rows == len(rows)
