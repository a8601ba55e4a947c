"""Streaming feeds: two batches and a restart equal a batch load; reruns add nothing."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from tests.conftest import data_dir
from yuholake.sinks.files import land, write_files
from yuholake.streaming import listings
from yuholake.tables import  read_table

LOADED_AT = dt.datetime(2026, 7, 1)


def test_listing_intake_keeps_first_listing(spark):
    def body(entries):
        # Listing bodies are made up for the test.
        return json.dumps({"results": entries}, ensure_ascii=False)

    def entry(doc, form="030000", doc_type="120"):
        return {"docID": doc, "edinetCode": "E1", "ordinanceCode": "010", "formCode": form,
                "docTypeCode": doc_type, "csvFlag": "1", "submitDateTime": "2026-06-01 10:00"}

    rows = [("p1", dt.date(2026, 6, 1), dt.datetime(2026, 6, 2, 3), 200, body([entry("S1")])),
            ("p2", dt.date(2026, 6, 1), dt.datetime(2026, 6, 3, 3), 200, body([entry("S1"), entry("S2")])),
            ("p3", dt.date(2026, 6, 2), dt.datetime(2026, 6, 4, 3), 200,
             body([entry("S3", "030001", "130"), entry("S4", doc_type="140")]))]
    responses = spark.createDataFrame(rows, listings.RESPONSE_SCHEMA)
    root = tempfile.mkdtemp(prefix="feed-listings-")
    for part in (responses.where("path = 'p1'"), responses.where("path <> 'p1'")):
        part.write.mode("append").parquet(f"{root}/in")
        listings.stream_listing_intake(spark, f"{root}/in", f"{root}/log", f"{root}/c")
    listings.stream_listing_intake(spark, f"{root}/in", f"{root}/log", f"{root}/c")
    got = {r.docID: (r.kind, r.fetchDate) for r in
           listings.resolve_intake(spark.read.parquet(f"{root}/log")).collect()}
    assert got == {"S1": ("original", dt.date(2026, 6, 1)), "S2": ("original", dt.date(2026, 6, 1)),
                   "S3": ("amendment", dt.date(2026, 6, 2))}
