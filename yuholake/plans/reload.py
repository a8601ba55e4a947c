"""Full reload of the three raw tables from landed files.

Each table is read with its loader (lenient metadata CSV, positional UTF-16
fact files, positional company CSV after a banner line), gets lineage columns
and replaces the previous table in full, so running the reload twice leaves
one copy of every landed row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yuholake.sinks.tables import table_refresh
from yuholake.sources.files import facts_load, filings_load
from yuholake.sources.registers import companies_positional


def reload_raw_tables(spark: SparkSession, filings_path: str, facts_path: str,
                      companies_path: str, out_root: str,
                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """Reload filings, facts and companies from their landed files into ``out_root``.

    Returns (table_name, row_count) of the replaced tables.
    """
    tables = {
        "filings": filings_load(spark, filings_path, loaded_at),
        "facts": facts_load(spark, facts_path, loaded_at),
        "companies": companies_positional(spark, companies_path, loaded_at),
    }
    counts = None
    for name, df in tables.items():
        written = table_refresh(df, f"{out_root}/{name}")
        row = written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts
