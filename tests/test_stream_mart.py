"""The streamed growth mart equals the one built from all landed files at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from yuholake.jobs.landing import mart_from_landing
from yuholake.streaming.mart import feed_failures, stream_growth_mart
from yuholake.tables import read_table

TABLES = ("listing_responses", "archives", "register_files")


def _run(spark, root, schemas, **options):
    streams = [spark.readStream.schema(schemas[t]).options(**options).parquet(f"{root}/in/{t}") for t in TABLES]
    return stream_growth_mart(*streams, f"{root}/feed")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_order_gives_the_same_mart(spark, data_root, tmp_path, folder):
    path = data_dir(data_root, folder)
    tables = {t: read_table(spark, path, t) for t in TABLES}
    tables["archives"] = tables["archives"].unionByName(read_table(spark, path, "older_archives"))
    schemas = {t: df.schema for t, df in tables.items()}
    for t, df in tables.items():
        df.limit(0).write.parquet(f"{tmp_path}/in/{t}")
    assert _run(spark, tmp_path, schemas).count() == 0
    # Archives come before the listings that name them, and half of all files come twice.
    arrivals = [("archives", 0), ("listing_responses", 1), ("register_files", 0), ("listing_responses", 0),
                ("archives", 1), ("register_files", 1), ("archives", 0), ("listing_responses", 1)]
    for i, (t, half) in enumerate(arrivals):
        tables[t].where(F.pmod(F.xxhash64("path"), F.lit(2)) == half).write.mode("append").parquet(f"{tmp_path}/in/{t}")
        if i in (1, 4, 7):
            got = _run(spark, tmp_path, schemas, maxFilesPerTrigger="2")
    expected = mart_from_landing(spark, path)
    assert got.columns == expected.columns and expected.count() > 0
    assert_same_rows(got.toPandas(), expected.toPandas())
    assert_same_rows(_run(spark, tmp_path, schemas).toPandas(), expected.toPandas())
    failures = feed_failures(spark, str(tmp_path / "feed"))
    assert failures.count() == failures.select("source", "path").distinct().count()
    assert failures.where("reason IS NULL").count() == 0
    assert failures.count() > 0 or folder == "sf0.001"
