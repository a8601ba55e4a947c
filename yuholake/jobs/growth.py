"""Jobs of the model build, the screens and the chart reports.

Screens and reports build the mart from the raw tables, or read the one given
as ``built``, say the result of ``growth_mart_build``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yuholake.operators import filings as filing_ops
from yuholake.operators import growth as growth_ops
from yuholake.operators import disclosures, figures, peers, registers, reports, revenue, screens
from yuholake.plans.mart import build_growth_mart, mart_stages
from yuholake.sinks.tables import table_for, table_refresh, view_refresh
from yuholake.tables import read_table

# Questions of the disclosure search: growth by new business, currency risk, information security.
SEARCHED = ("新規事業による成長", "為替相場の変動リスク", "情報セキュリティ体制")


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "filings"), read_table(spark, data_dir, "facts"),
            read_table(spark, data_dir, "companies"))


def mart(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """The growth mart: ``built`` if given, else a lazy plan over the raw tables."""
    return built if built is not None else mart_stages(*_raw(spark, data_dir))["mart"]


def _cagr_companies(spark: SparkSession, data_dir: str, built: DataFrame | None) -> DataFrame:
    """The companies of the CAGR screen in no order, for reports that have their own."""
    return mart(spark, data_dir, built).where(screens.cagr_condition())


def growth_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, write it as the ``growth_mart`` table and run its checks.

    The table lives under the work root, one per input folder, and each build
    replaces the previous one.
    """
    return build_growth_mart(spark, *_raw(spark, data_dir), table_path=table_for(spark, data_dir, "growth_mart")).mart


def high_growth_companies(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Flagship screen: four-year CAGR >= 40 % from >= 100 million yen, best first.

    Published under both of its names as session views.
    """
    cagr = screens.screen_cagr(mart(spark, data_dir, built))
    view_refresh(cagr, "high_growth_four_year_cagr")
    return view_refresh(cagr, "high_growth_companies")


def annual_report_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual reports (type 120/130, form 030000/030001) with the ten data columns."""
    return filing_ops.annual_report_filter(read_table(spark, data_dir, "filings"))


def period_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual filings with missing period bounds filled from their descriptions."""
    return filing_ops.annual_filings(read_table(spark, data_dir, "filings"))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest submission per company and backfilled period: amendments replace originals."""
    return filing_ops.latest_version(filing_ops.annual_filings(read_table(spark, data_dir, "filings")))


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per company: latest period end, then latest submission."""
    return filing_ops.latest_report(filing_ops.annual_filings(read_table(spark, data_dir, "filings")))


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reports whose period start or end is still missing after the backfill."""
    return filing_ops.missing_periods(latest_report(spark, data_dir))


def revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-year net-sales series for every document of the facts."""
    return revenue.revenue_pivot(read_table(spark, data_dir, "facts"))


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-, four- and five-year simple growth rates per document."""
    return revenue.growth_rates(read_table(spark, data_dir, "facts"))


def cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-year compound annual growth rate per document."""
    return revenue.cagr(read_table(spark, data_dir, "facts"))


def consecutive_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two- and four-year strictly rising revenue flags per document."""
    return revenue.consecutive_growth(read_table(spark, data_dir, "facts"))


def growth_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's latest report joined to its revenue series, with growth measures."""
    return mart_stages(*_raw(spark, data_dir))["growth"]


def growth_with_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth analysis with the newest register attributes: the mart, not written."""
    return mart(spark, data_dir)


def company_newest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest register row per company from the appended snapshots."""
    return growth_ops.company_newest_snapshot(read_table(spark, data_dir, "companies"))


def screen_one_year(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Companies whose revenue grew at least 40 % in one year, best first."""
    return screens.screen_one_year(mart(spark, data_dir, built))


def screen_four_year_total(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Four-year total growth of at least 40 % from at least 100 million yen."""
    return screens.screen_four_year_total(mart(spark, data_dir, built))


def screen_cagr(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """The flagship CAGR screen, without publishing views."""
    return screens.screen_cagr(mart(spark, data_dir, built))


def screen_strict(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """The CAGR screen restricted to revenue rising in each of the last four years."""
    return screens.screen_strict(mart(spark, data_dir, built))


def screen_counts(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Sizes of the four growth screens, always four rows."""
    return screens.screen_counts(mart(spark, data_dir, built))


def sales_size_band(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """CAGR-screen companies banded by sales four years ago, with yen labels."""
    return reports.sales_size_band(_cagr_companies(spark, data_dir, built))


def industry_share(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Count and share of CAGR-screen companies per industry (unknown as 不明)."""
    return reports.industry_share(_cagr_companies(spark, data_dir, built))


def industry_avg_cagr(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Industries with at least two CAGR-screen companies, by mean CAGR, top ten."""
    return reports.industry_avg_cagr(_cagr_companies(spark, data_dir, built))


def cagr_ranking(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """CAGR-screen companies ranked by CAGR in percent."""
    return reports.cagr_ranking(_cagr_companies(spark, data_dir, built))


def top_growth(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """The twenty leaders of the one-year and four-year total screens."""
    return reports.top_growth(mart(spark, data_dir, built))


def streak_listing(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """First twenty rows of the CAGR and strict screens, streak flag false first."""
    return reports.streak_listing(_cagr_companies(spark, data_dir, built))


def industry_cagr_median(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Approximate median CAGR per industry over the whole mart."""
    return reports.industry_cagr_median(mart(spark, data_dir, built))


def industry_cagr_spread(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Count, mean, deviation and range of CAGR per industry over the whole mart."""
    return reports.industry_cagr_spread(mart(spark, data_dir, built))


def sales_increase_ranking(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Companies ranked by absolute revenue increase over four years."""
    return reports.sales_increase_ranking(mart(spark, data_dir, built))


def growth_report_tables(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """The chart tables over the CAGR screen, stacked into one long table."""
    return reports.growth_report_long(_cagr_companies(spark, data_dir, built))


def amendment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each original annual report to its amendments."""
    return filing_ops.amendment_lag(filing_ops.annual_filings(read_table(spark, data_dir, "filings")))


def register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose name or industry changed between register snapshots."""
    return registers.register_changes(read_table(spark, data_dir, "companies"))


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal years whose net sales a later report restated, with first and latest value."""
    filings, facts, _ = _raw(spark, data_dir)
    return revenue.restated_sales(filing_ops.annual_filings(filings), facts)


def ifrs_revenue_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of companies that report IFRS revenue and no net sales, in a table beside the mart."""
    filings, facts, companies = _raw(spark, data_dir)
    latest = filing_ops.latest_report(filing_ops.annual_filings(filings))
    series = revenue.ifrs_only_series(facts)
    growth = growth_ops.growth_analysis(latest.join(series.select("docID"), "docID", "left_semi"), series)
    found = growth_ops.growth_with_industry(growth, growth_ops.company_newest_snapshot(companies))
    return table_refresh(found, table_for(spark, data_dir, "ifrs_growth"))


def company_financial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's key figures over the years with yearly growth, from its latest report."""
    filings, facts, _ = _raw(spark, data_dir)
    latest = filing_ops.latest_report(filing_ops.annual_filings(filings))
    return table_refresh(figures.company_financial_trend(latest, facts),
                         table_for(spark, data_dir, "company_financial_trend"))


def disclosure_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long texts of each company's reports with company, industry and period, for search."""
    filings, facts, companies = _raw(spark, data_dir)
    versions = filing_ops.latest_version(filing_ops.annual_filings(filings))
    found = figures.disclosure_texts(versions, facts, growth_ops.company_newest_snapshot(companies))
    return table_refresh(found, table_for(spark, data_dir, "disclosure_texts"))


def _report_texts(spark: SparkSession, data_dir: str, built: DataFrame | None) -> DataFrame:
    """The long texts of all reports: ``built`` if given, say by ``disclosure_text_table``, else written anew."""
    if built is not None:
        return built
    versions = filing_ops.latest_version(filing_ops.annual_filings(read_table(spark, data_dir, "filings")))
    found = figures.report_texts(versions.select("edinetCode", "filerName", "periodEnd", "docID"), read_table(spark, data_dir, "facts"))
    return table_refresh(found, table_for(spark, data_dir, "report_texts"))


def disclosure_changes(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """What each company newly says, or no longer says, compared with its report before."""
    return disclosures.disclosure_changes(_report_texts(spark, data_dir, built))


def disclosure_search(spark: SparkSession, data_dir: str, built: DataFrame | None = None,
                      queries: tuple[str, ...] = SEARCHED, k: int = 10) -> DataFrame:
    """The disclosure texts that best answer each question."""
    return disclosures.disclosure_search(_report_texts(spark, data_dir, built), list(queries), k)


def peer_comparison(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """Every company's growth and sales beside those of its industry."""
    return peers.peer_comparison(mart(spark, data_dir, built))


def high_growth_odds(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    """How common high growth is in each industry and size band."""
    return peers.high_growth_odds(mart(spark, data_dir, built))


def segment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each business segment adds to the growth of its company."""
    filings, facts, _ = _raw(spark, data_dir)
    return peers.segment_growth(filing_ops.latest_report(filing_ops.annual_filings(filings)), facts)


def screen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each company entered or left the high-growth screen."""
    filings, facts, _ = _raw(spark, data_dir)
    return peers.screen_history(filing_ops.annual_filings(filings), facts)
