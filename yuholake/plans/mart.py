"""The model build: raw tables -> growth mart table -> screens, with declared checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yuholake.operators.filings import annual_filings, annual_report_filter, latest_report
from yuholake.operators.growth import (company_newest_snapshot, growth_analysis,
                                       growth_with_industry)
from yuholake.operators.quality import check_unique, not_null_violations
from yuholake.operators.revenue import revenue_pivot, revenue_series
from yuholake.operators.screens import (screen_cagr, screen_four_year_total, screen_one_year,
                                        screen_strict)
from yuholake.session import ensure_checkpoint_dir
from yuholake.sinks.tables import table_refresh

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when a declared data test finds violations and the caller asked to fail."""


@dataclass
class MartBuild:
    mart: DataFrame          # the written mart table, read back
    not_null: DataFrame      # check_name, violations
    unique: DataFrame        # docID, row_count of documents that the mart holds twice


def mart_stages(filings: DataFrame, facts: DataFrame, companies: DataFrame) -> dict[str, DataFrame]:
    """Every stage of the model build as a lazy DataFrame, by stage name."""
    return stages_from_series(filings, revenue_series(facts), companies)


def stages_from_series(filings: DataFrame, series: DataFrame, companies: DataFrame) -> dict[str, DataFrame]:
    """The stages of the build over a revenue series that is already there."""
    staged = annual_filings(filings)
    latest = latest_report(staged)
    growth = growth_analysis(latest, series)
    mart = growth_with_industry(growth, company_newest_snapshot(companies))
    return {"staged": staged, "latest": latest, "series": series, "growth": growth, "mart": mart}


def declared_not_null_checks(filings: DataFrame, facts: DataFrame,
                             companies: DataFrame) -> DataFrame:
    """The five declared not-null checks, one row each with its violation count."""
    ensure_checkpoint_dir(filings.sparkSession)
    annual = annual_report_filter(filings)
    # Written once for its own check and for the mart that is built on it.
    growth = mart_stages(filings, facts, companies)["growth"].checkpoint()
    # Counted per stage as declared, so a fault introduced by any stage shows.
    return not_null_violations({
        "staging.docID": (annual, "docID"),
        "staging.edinetCode": (annual, "edinetCode"),
        "revenue.docID": (revenue_pivot(facts), "docID"),
        "growth.edinetCode": (growth, "edinetCode"),
        "mart.edinetCode": (growth_with_industry(growth, company_newest_snapshot(companies)), "edinetCode"),
    })


def build_growth_mart(spark: SparkSession, filings: DataFrame, facts: DataFrame,
                      companies: DataFrame, table_path: str,
                      fail_on_violation: bool = False) -> MartBuild:
    """Build the mart from the raw tables and write it with its checks, see :func:`write_mart`."""
    return write_mart(mart_stages(filings, facts, companies)["mart"], table_path, fail_on_violation)


def write_mart(rows: DataFrame, table_path: str, fail_on_violation: bool = False) -> MartBuild:
    """Write the mart to ``table_path`` (replacing it) and run its declared checks.

    Checks: no null ``edinetCode``, counted while the mart is written, and no
    document twice in the revenue series, which would repeat it in the mart.
    Neither reads the raw tables again. Violations are logged, or raised with
    ``fail_on_violation``.
    """
    written = Observation("growth mart")
    mart = table_refresh(rows.observe(written, F.count_if(F.col("edinetCode").isNull()).alias("nulls")), table_path)
    nulls = written.get.get("nulls", 0)
    unique = check_unique(mart, "docID")
    failed = {name: n for name, n in (("mart.edinetCode", nulls), ("revenue.docID unique", unique.count())) if n}
    if failed:
        msg = f"growth mart checks failed: {failed}"
        if fail_on_violation:
            raise DataQualityError(msg)
        log.warning(msg)
    not_null = rows.sparkSession.createDataFrame([("mart.edinetCode", nulls)], "check_name string, violations long")
    return MartBuild(mart=mart, not_null=not_null, unique=unique)


def screens(mart: DataFrame) -> dict[str, DataFrame]:
    """The four screens and the flagship alias, by published table name."""
    cagr = screen_cagr(mart)
    return {
        "high_growth_one_year": screen_one_year(mart),
        "high_growth_four_year_total": screen_four_year_total(mart),
        "high_growth_four_year_cagr": cagr,
        "high_growth_companies": cagr,
        "strict_high_growth_companies": screen_strict(mart),
    }
