"""Jobs without checking SQL: checked against brute force, round trips or their parts."""

from __future__ import annotations

import io
import tempfile
import zipfile

from tests.conftest import data_dir
from yuholake.jobs import growth, ingest, quality
from yuholake.operators import reports, screens
from yuholake.sources.archives import run_date_from_path
from yuholake.tables import FACT_COLUMNS, read_table


def test_preview_rows_are_fact_rows(spark, data_root):
    path = data_dir(data_root, "odd")
    rows = quality.preview_rows(spark, path)
    assert rows.count() == 10
    facts = read_table(spark, path, "facts").select(*FACT_COLUMNS)
    assert rows.exceptAll(facts).count() == 0


def test_payloads_equal_members(spark, data_root):
    path = data_dir(data_root, "sf0.01")
    landed = {(r.run_date, r.docID): (r.length, bytes(r.payload))
              for r in ingest.payload_sink(spark, path).collect()}
    archives = read_table(spark, path, "archives").withColumn("run_date", run_date_from_path())
    expected = {}
    for r in archives.collect():
        try:
            zf = zipfile.ZipFile(io.BytesIO(bytes(r.content)))
        except (zipfile.BadZipFile, ValueError):
            continue
        for info in zf.infolist():
            name = info.filename.lower()
            if "asr" in name and name.endswith(".csv"):
                data = zf.read(info)
                expected[(r.run_date, r.path.rsplit("/", 1)[1][:-4])] = (len(data), data)
                break
    assert landed == expected


def test_report_tables_agree_with_their_parts(spark, data_root):
    mart = growth.mart(spark, data_dir(data_root, "sf0.1")).cache()
    screen = screens.screen_cagr(mart)
    long = reports.growth_report_long(screen).toPandas()
    n = screen.count()
    assert {"cagr_ranking", "sales_size_band", "industry_share"} <= set(long["report"]) or n == 0
    means = reports.industry_avg_cagr(screen).toPandas()
    assert long[long.report == "industry_avg_cagr"].shape[0] == len(means)
    assert long[long.report == "cagr_ranking"].shape[0] == n
    assert long[long.report == "sales_size_band"]["company_count"].sum() == n
    assert long[long.report == "industry_share"]["company_count"].sum() == n
    mart.unpersist()


def test_table_versions_replace_without_deleting(spark, data_root):
    from yuholake.sinks.tables import read_current, table_refresh, table_versions

    path = tempfile.mkdtemp(prefix="versions-") + "/t"
    first = spark.createDataFrame([(1,), (1,)], "v int")
    table_refresh(first, path)
    table_refresh(spark.createDataFrame([(2,)], "v int"), path)
    assert len(table_versions(spark, path)) == 2
    assert [r.v for r in read_current(spark, path).collect()] == [2]
    table_refresh(first, path)
    assert sorted(r.v for r in read_current(spark, path).collect()) == [1, 1]
