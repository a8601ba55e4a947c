"""From landed files alone to the mart, and where documents get lost on the way."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from tests.conftest import data_dir
from yuholake.jobs import growth, ingest, landing
from yuholake.operators.reconciliation import intake_reconciliation
from yuholake.plans.mart import build_growth_mart
from yuholake.sources.archives import FACT_HEADERS

FILE = "path string, modificationTime timestamp, content binary"
SALES = "jpcrp_cor:NetSalesSummaryOfBusinessResults"


def _entry(doc, company, **more):
    # Listing entries, facts and register lines are made up for the test.
    return {"docID": doc, "edinetCode": company, "filerName": "NULL", "periodStart": "2025-04-01",
            "periodEnd": "2026-03-31", "submitDateTime": "2026-06-20 10:00", "ordinanceCode": "010",
            "formCode": "030000", "docTypeCode": "120", "csvFlag": "1", **more}


def _archive(sales):
    lines = ["\t".join(FACT_HEADERS)] + ["\t".join([SALES, "", context, "", "", "", "", "", str(value)])
                                         for context, value in sales.items()]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("x/jpcrp-asr.csv", b"\xff\xfe" + "\n".join(lines).encode("utf-16-le"))
    return bytearray(out.getvalue())


def test_nothing_landed_gives_an_empty_mart(spark, data_root):
    path = data_dir(data_root, "odd")
    tables = [landing.read_table(spark, path, t).limit(0) for t in ("listing_responses", "archives", "register_files")]
    landed = landing.load_landed(*tables, ingest.new_work_dir(spark, "empty"))
    assert landed.filings.count() == landed.facts.count() == landed.companies.count() == 0


def test_first_gap_of_each_document(spark):
    def docs(*names):
        return spark.createDataFrame([(n,) for n in names], "docID string")

    archives = spark.createDataFrame([("a", "failed"), ("a", "extracted"), ("b", "skipped"), ("b", "failed"),
                                      ("c", "extracted"), ("e", "extracted"), (None, "failed")], "docID string, status string")
    got = intake_reconciliation(docs("a", "a", "b", "c", "d"), docs("a", "b", "c"), archives, docs("a", "a", "b", "e", None))
    assert {r.docID: tuple(r)[1:] for r in got.collect()} == {
        "a": (True, True, "extracted", True, None), "b": (True, True, "skipped", True, "archive"),
        "c": (True, True, "extracted", False, "facts"), "d": (True, False, None, False, "metadata"),
        "e": (False, False, "extracted", True, "listing")}


def test_screens_read_a_built_mart(spark, data_root, tmp_path):
    path = data_dir(data_root, "sf0.1")
    built = growth.growth_mart_build(spark, path)
    assert growth.cagr_ranking(spark, path, built).collect() == growth.cagr_ranking(spark, path).collect()
    plan = growth.screen_one_year(spark, path, built)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(one_year_growth_rate,0.4)" in plan and "element_id" not in plan
