"""DuckDB SQL for the model-build jobs, used to test them.

Each constant states what one job returns over views named after the raw
tables. They share the named steps of ``growth_mart.sql``.
"""

from __future__ import annotations

from pathlib import Path

GROWTH_MART = Path(__file__).with_name("growth_mart.sql").read_text(encoding="utf-8")
# The named steps of the mart, ready for another final SELECT.
MART_STEPS = GROWTH_MART.rsplit("SELECT * FROM mart", 1)[0]

_FILING_COLUMNS = ("docID, edinetCode, filerName, docDescription, periodStart, periodEnd, "
                   "submitDateTime, formCode, docTypeCode, fetchDate")
_CAGR_SCREEN = "four_year_cagr >= 0.40 AND sales_4_years_ago >= 100000000"
_TOTAL_SCREEN = "four_year_total_growth_rate >= 0.40 AND sales_4_years_ago >= 100000000"

ANNUAL_REPORT_FILTER = f"""
SELECT {_FILING_COLUMNS} FROM filings
WHERE docTypeCode IN ('120', '130') AND formCode IN ('030000', '030001')
"""

PERIOD_BACKFILL = MART_STEPS + f"SELECT {_FILING_COLUMNS} FROM staged"
LATEST_VERSION = MART_STEPS + f"SELECT {_FILING_COLUMNS} FROM versions"
LATEST_REPORT = MART_STEPS + f"SELECT {_FILING_COLUMNS} FROM latest"
MISSING_PERIODS = MART_STEPS + """
SELECT edinetCode, docID, docDescription, periodStart, periodEnd FROM latest
WHERE periodStart IS NULL OR periodEnd IS NULL"""
GROWTH_ANALYSIS = MART_STEPS + "SELECT * FROM growth"
COMPANY_NEWEST_SNAPSHOT = MART_STEPS + """
SELECT edinetCode, master_filerName, industry, secCode, fiscal_year_end, listing_status,
       has_consolidated, loaded_at FROM newest_company"""

HIGH_GROWTH_COMPANIES = MART_STEPS + f"""
SELECT * FROM mart WHERE {_CAGR_SCREEN} ORDER BY four_year_cagr DESC, edinetCode"""
SCREEN_ONE_YEAR = MART_STEPS + """
SELECT * FROM mart WHERE one_year_growth_rate >= 0.40 ORDER BY one_year_growth_rate DESC, edinetCode"""
SCREEN_FOUR_YEAR_TOTAL = MART_STEPS + f"""
SELECT * FROM mart WHERE {_TOTAL_SCREEN} ORDER BY four_year_total_growth_rate DESC, edinetCode"""
SCREEN_STRICT = MART_STEPS + f"""
SELECT * FROM mart WHERE {_CAGR_SCREEN} AND four_year_consecutive_growth
ORDER BY four_year_cagr DESC, edinetCode"""
SCREEN_COUNTS = MART_STEPS + f"""
SELECT 'one_year' AS metric, COUNT(*) FILTER (WHERE one_year_growth_rate >= 0.40) AS company_count FROM mart
UNION ALL SELECT 'four_year_total', COUNT(*) FILTER (WHERE {_TOTAL_SCREEN}) FROM mart
UNION ALL SELECT 'four_year_cagr', COUNT(*) FILTER (WHERE {_CAGR_SCREEN}) FROM mart
UNION ALL SELECT 'strict', COUNT(*) FILTER (WHERE {_CAGR_SCREEN} AND four_year_consecutive_growth) FROM mart"""

_SCREEN = MART_STEPS.rstrip() + f""",
screen AS (SELECT * FROM mart WHERE {_CAGR_SCREEN})
"""

SALES_SIZE_BAND = _SCREEN + """
SELECT edinetCode, filerName, sales_4_years_ago,
       CASE WHEN sales_4_years_ago < 1000000000 THEN '10億円未満'
            WHEN sales_4_years_ago < 10000000000 THEN '10億〜100億円'
            WHEN sales_4_years_ago < 100000000000 THEN '100億〜1,000億円'
            WHEN sales_4_years_ago < 300000000000 THEN '1,000億〜3,000億円'
            WHEN sales_4_years_ago IS NOT NULL THEN '3,000億円以上' END AS size_band,
       CASE WHEN sales_4_years_ago / 1e8 >= 10000
            THEN CAST(CAST(round_even(sales_4_years_ago / 1e8 / 10000, 0) AS BIGINT) AS VARCHAR) || '兆円'
            WHEN sales_4_years_ago IS NOT NULL
            THEN CAST(CAST(round_even(sales_4_years_ago / 1e8, 0) AS BIGINT) AS VARCHAR) || '億円'
       END AS base_label,
       four_year_cagr * 100 AS cagr_percent
FROM screen"""

INDUSTRY_SHARE = _SCREEN + """
SELECT COALESCE(industry, '不明') AS industry, COUNT(*) AS company_count,
       round_even(COUNT(*) * 100.0 / (SELECT COUNT(*) FROM screen), 1) AS share_percent
FROM screen GROUP BY 1"""

INDUSTRY_AVG_CAGR = _SCREEN + """
SELECT industry, COUNT(*) AS company_count, AVG(four_year_cagr * 100) AS avg_cagr_percent
FROM screen WHERE industry IS NOT NULL GROUP BY industry HAVING COUNT(*) >= 2
ORDER BY avg_cagr_percent DESC, industry LIMIT 10"""

CAGR_RANKING = _SCREEN + """
SELECT edinetCode, filerName, four_year_cagr * 100 AS cagr_percent,
       CAST(ROW_NUMBER() OVER (ORDER BY four_year_cagr DESC, edinetCode) AS INTEGER) AS rank
FROM screen"""

TOP_GROWTH = MART_STEPS + f"""
(SELECT 'one_year' AS metric, edinetCode, filerName, one_year_growth_rate AS rate,
        previous_sales AS base_sales, current_sales
 FROM mart WHERE one_year_growth_rate >= 0.40 ORDER BY rate DESC, edinetCode LIMIT 20)
UNION ALL
(SELECT 'four_year_total', edinetCode, filerName, four_year_total_growth_rate,
        sales_4_years_ago, current_sales
 FROM mart WHERE {_TOTAL_SCREEN} ORDER BY four_year_total_growth_rate DESC, edinetCode LIMIT 20)"""

STREAK_LISTING = _SCREEN + """
(SELECT 'cagr' AS list, edinetCode, filerName, four_year_cagr, four_year_consecutive_growth
 FROM screen ORDER BY four_year_consecutive_growth, four_year_cagr DESC, edinetCode LIMIT 20)
UNION ALL
(SELECT 'strict', edinetCode, filerName, four_year_cagr, four_year_consecutive_growth
 FROM screen WHERE four_year_consecutive_growth
 ORDER BY four_year_consecutive_growth, four_year_cagr DESC, edinetCode LIMIT 20)"""

SALES_INCREASE_RANKING = MART_STEPS + """
SELECT edinetCode, filerName, industry, current_sales - sales_4_years_ago AS increase,
       CAST(ROW_NUMBER() OVER (ORDER BY current_sales - sales_4_years_ago DESC, edinetCode)
            AS INTEGER) AS rank
FROM mart WHERE current_sales IS NOT NULL AND sales_4_years_ago IS NOT NULL"""

INDUSTRY_CAGR_SPREAD = MART_STEPS + """
SELECT COALESCE(industry, '不明') AS industry, COUNT(*) AS company_count,
       AVG(four_year_cagr) AS mean_cagr, STDDEV_SAMP(four_year_cagr) AS stddev_cagr,
       MIN(four_year_cagr) AS min_cagr, MAX(four_year_cagr) AS max_cagr
FROM mart WHERE four_year_cagr IS NOT NULL GROUP BY 1"""

# Revenue series of every document of the facts, matched or not.
_PIVOT = MART_STEPS.rstrip() + """,
doc_series AS (
    SELECT d.docID, s.sales_5_years_ago, s.sales_4_years_ago, s.sales_3_years_ago,
           s.sales_2_years_ago, s.previous_sales, s.current_sales
    FROM (SELECT DISTINCT docID FROM facts) d LEFT JOIN series s ON d.docID IS NOT DISTINCT FROM s.docID
)
"""
REVENUE_PIVOT = _PIVOT + "SELECT * FROM doc_series"
GROWTH_RATES = _PIVOT + """
SELECT docID,
       CASE WHEN previous_sales <> 0
            THEN CAST(current_sales - previous_sales AS DOUBLE) / previous_sales END AS one_year_growth_rate,
       CASE WHEN sales_4_years_ago <> 0
            THEN CAST(current_sales - sales_4_years_ago AS DOUBLE) / sales_4_years_ago END
           AS four_year_total_growth_rate,
       CASE WHEN sales_5_years_ago <> 0
            THEN CAST(current_sales - sales_5_years_ago AS DOUBLE) / sales_5_years_ago END
           AS five_year_growth_rate
FROM doc_series"""
CAGR = _PIVOT + """
SELECT docID, CASE WHEN current_sales > 0 AND sales_4_years_ago > 0
                   THEN POWER(CAST(current_sales AS DOUBLE) / sales_4_years_ago, 1.0 / 4) - 1 END
              AS four_year_cagr
FROM doc_series"""
CONSECUTIVE_GROWTH = _PIVOT + """
SELECT docID,
       COALESCE(sales_2_years_ago > 0 AND sales_2_years_ago < previous_sales
                AND previous_sales < current_sales, FALSE) AS two_year_consecutive_growth,
       COALESCE(sales_4_years_ago > 0 AND sales_4_years_ago < sales_3_years_ago
                AND sales_3_years_ago < sales_2_years_ago AND sales_2_years_ago < previous_sales
                AND previous_sales < current_sales, FALSE) AS four_year_consecutive_growth
FROM doc_series"""

AMENDMENT_LAG = MART_STEPS + """
SELECT edinetCode, periodStart, periodEnd, original_submitted, first_amended, last_amended,
       date_diff('day', original_submitted, first_amended)::INT AS days_to_first,
       date_diff('day', original_submitted, last_amended)::INT AS days_to_last, amendment_count
FROM (SELECT edinetCode, periodStart, periodEnd,
             min(submitDateTime::DATE) FILTER (docTypeCode = '120') AS original_submitted,
             min(submitDateTime::DATE) FILTER (docTypeCode = '130') AS first_amended,
             max(submitDateTime::DATE) FILTER (docTypeCode = '130') AS last_amended,
             count(DISTINCT docID) FILTER (docTypeCode = '130') AS amendment_count
      FROM staged
      WHERE edinetCode IS NOT NULL AND periodStart IS NOT NULL AND periodEnd IS NOT NULL
        AND submitDateTime IS NOT NULL
      GROUP BY ALL)
WHERE original_submitted IS NOT NULL AND first_amended IS NOT NULL"""

REGISTER_CHANGES = """
WITH chosen AS (
  SELECT *, row_number() OVER (PARTITION BY edinetCode, loaded_at ORDER BY raw_file_name DESC NULLS LAST,
                               master_filerName DESC NULLS LAST, industry DESC NULLS LAST) AS n FROM companies),
cleaned AS (
  SELECT edinetCode, loaded_at, nullif(trim(master_filerName, ' 　'), '') AS name,
         nullif(trim(industry, ' 　'), '') AS industry FROM chosen WHERE n = 1),
pairs AS (
  SELECT edinetCode, loaded_at, lag(loaded_at) OVER w AS previous_loaded_at, lag(name) OVER w AS previous_name, name,
         lag(industry) OVER w AS previous_industry, industry
  FROM cleaned WINDOW w AS (PARTITION BY edinetCode ORDER BY loaded_at))
SELECT *, name IS DISTINCT FROM previous_name AS name_changed,
       industry IS DISTINCT FROM previous_industry AS industry_changed
FROM pairs WHERE previous_loaded_at IS NOT NULL AND (name_changed OR industry_changed)"""

IFRS_REVENUE_FALLBACK = (MART_STEPS.replace("NetSalesSummary", "RevenueIFRSSummary") + """
SELECT * FROM mart
WHERE coalesce(sales_5_years_ago, sales_4_years_ago, sales_3_years_ago, sales_2_years_ago, previous_sales,
               current_sales) IS NOT NULL
  AND docID NOT IN (
    SELECT docID FROM facts
    WHERE element_id = 'jpcrp_cor:NetSalesSummaryOfBusinessResults'
      AND regexp_full_match(context_id, '(Current|Prior[1-5])YearDuration')
      AND regexp_matches(value_text, '^\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*$'))""")

RESTATED_SALES = MART_STEPS.rstrip() + """,
stated AS (
  SELECT a.edinetCode, a.docID, a.submitDateTime, f.v AS sales,
         strftime(a.periodEnd - to_years(CASE WHEN f.context_id = 'CurrentYearDuration' THEN 0
                                              ELSE f.context_id[6]::INT END), '%Y-%m') AS fiscal_month
  FROM annual a JOIN (SELECT docID, context_id, max(v) AS v FROM sales_facts GROUP BY ALL) f USING (docID)
  WHERE a.periodEnd IS NOT NULL AND a.submitDateTime IS NOT NULL AND f.v IS NOT NULL),
ends AS (
  SELECT edinetCode, fiscal_month, first_value(docID) OVER w AS first_docID, first_value(sales) OVER w AS first_sales,
         last_value(docID) OVER w AS latest_docID, last_value(sales) OVER w AS latest_sales
  FROM stated WINDOW w AS (PARTITION BY edinetCode, fiscal_month ORDER BY submitDateTime, docID, sales
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT DISTINCT *, latest_sales - first_sales AS difference FROM ends WHERE first_sales <> latest_sales"""

COMPANY_FINANCIAL_TREND = MART_STEPS.rstrip() + r""",
figures AS (
  SELECT docID, element_id, context_id, regexp_extract(context_id, '(Duration|Instant)$') AS kind,
         CASE WHEN context_id LIKE 'Current%' THEN 0 ELSE context_id[6]::INT END AS ago,
         max(trim(value_text, ' ')::DOUBLE) AS value
  FROM facts
  WHERE element_id LIKE '%SummaryOfBusinessResults'
    AND regexp_full_match(context_id, '(Current|Prior[1-5])Year(Duration|Instant)')
    AND regexp_full_match(value_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
  GROUP BY ALL)
SELECT l.edinetCode, f.element_id, f.context_id, l.docID, l.filerName, (year(l.periodEnd) - f.ago)::INT AS fiscal_year,
       f.value, CASE WHEN e.value <> 0 THEN (f.value - e.value) / e.value END AS growth_rate
FROM latest l JOIN figures f USING (docID)
LEFT JOIN figures e ON e.docID = f.docID AND e.element_id = f.element_id AND e.kind = f.kind AND e.ago = f.ago + 1"""

DISCLOSURE_TEXT_TABLE = MART_STEPS + """
SELECT v.edinetCode, v.periodStart, v.periodEnd, v.docID, v.filerName, c.industry, f.element_id,
       max(f.item_name) AS item_name, f.value_text AS text
FROM versions v JOIN facts f USING (docID) LEFT JOIN newest_company c ON c.edinetCode = v.edinetCode
WHERE f.element_id LIKE '%TextBlock' AND f.value_text <> ''
GROUP BY ALL"""

PEER_COMPARISON = MART_STEPS.rstrip() + """,
peers AS (SELECT * FROM mart WHERE industry IS NOT NULL AND four_year_cagr IS NOT NULL)
SELECT edinetCode, filerName, industry, four_year_cagr, current_sales, COUNT(*) OVER i AS peer_count,
       RANK() OVER (PARTITION BY industry ORDER BY four_year_cagr DESC) AS cagr_rank,
       RANK() OVER (PARTITION BY industry ORDER BY current_sales DESC) AS sales_rank,
       MEDIAN(four_year_cagr) OVER i AS median_cagr, four_year_cagr - MEDIAN(four_year_cagr) OVER i AS cagr_gap,
       current_sales / SUM(current_sales) OVER i AS sales_share
FROM peers WINDOW i AS (PARTITION BY industry)"""

HIGH_GROWTH_ODDS = MART_STEPS.rstrip() + f""",
grouped AS (
  SELECT COALESCE(industry, '不明') AS industry, CASE WHEN sales_4_years_ago < 1000000000 THEN '10億円未満'
            WHEN sales_4_years_ago < 10000000000 THEN '10億〜100億円'
            WHEN sales_4_years_ago < 100000000000 THEN '100億〜1,000億円'
            WHEN sales_4_years_ago < 300000000000 THEN '1,000億〜3,000億円'
            WHEN sales_4_years_ago IS NOT NULL THEN '3,000億円以上' END AS size_band, four_year_cagr >= 0.40 AS high
  FROM mart WHERE four_year_cagr IS NOT NULL AND sales_4_years_ago >= 100000000)
SELECT industry, size_band, COUNT(*) AS company_count, COUNT(*) FILTER (WHERE high) AS high_growth_count,
       100.0 * COUNT(*) FILTER (WHERE high) / COUNT(*) AS high_growth_percent
FROM grouped GROUP BY CUBE (industry, size_band) HAVING COUNT(*) > 0"""

SEGMENT_GROWTH = MART_STEPS.rstrip() + r""",
segments AS (
  SELECT l.edinetCode, f.element_id, substr(f.context_id, strpos(f.context_id, '_') + 1) AS segment, f.docID,
         MAX(trim(f.value_text, ' ')::DOUBLE) FILTER (WHERE f.context_id LIKE 'Current%') AS current_value,
         MAX(trim(f.value_text, ' ')::DOUBLE) FILTER (WHERE f.context_id LIKE 'Prior%') AS previous_value
  FROM latest l JOIN facts f USING (docID)
  WHERE regexp_full_match(f.context_id, '(CurrentYear|Prior1Year)Duration_jpcrp.*Segment.*Member')
    AND regexp_full_match(f.value_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
  GROUP BY ALL)
SELECT edinetCode, element_id, segment, docID, current_value, previous_value, current_value - previous_value AS change,
       (current_value - previous_value) / NULLIF(previous_value, 0) AS growth_rate,
       (current_value - previous_value) / NULLIF(SUM(previous_value) FILTER (WHERE current_value IS NOT NULL)
           OVER (PARTITION BY edinetCode, element_id), 0) AS contribution
FROM segments"""

SCREEN_HISTORY = MART_STEPS.rstrip() + """,
times AS (SELECT DISTINCT edinetCode, submitDateTime FROM staged
          WHERE edinetCode IS NOT NULL AND submitDateTime IS NOT NULL),
chosen AS (
  SELECT t.edinetCode, t.submitDateTime, s.docID FROM times t
  JOIN staged s ON s.edinetCode = t.edinetCode AND s.submitDateTime <= t.submitDateTime
  QUALIFY ROW_NUMBER() OVER (PARTITION BY t.edinetCode, t.submitDateTime
                             ORDER BY s.periodEnd DESC NULLS LAST, s.submitDateTime DESC, s.docID DESC) = 1),
screened AS (
  SELECT c.*, CASE WHEN s.current_sales > 0 AND s.sales_4_years_ago > 0
                   THEN pow(s.current_sales / s.sales_4_years_ago, 0.25) - 1 END AS four_year_cagr,
         COALESCE(four_year_cagr >= 0.40 AND s.sales_4_years_ago >= 100000000, FALSE) AS inside
  FROM chosen c LEFT JOIN series s USING (docID))
SELECT edinetCode, submitDateTime, CASE WHEN inside THEN 'entered' ELSE 'left' END AS event, docID, four_year_cagr
FROM screened
QUALIFY inside <> LAG(inside, 1, FALSE) OVER (PARTITION BY edinetCode ORDER BY submitDateTime)"""

DISCLOSURE_CHANGES = MART_STEPS.rstrip() + r""",
texts AS (
  SELECT DISTINCT v.edinetCode, f.element_id, v.periodEnd, v.docID, f.value_text
  FROM versions v JOIN facts f USING (docID)
  WHERE v.periodEnd IS NOT NULL AND f.element_id LIKE '%TextBlock' AND f.value_text <> ''),
counted AS (
  SELECT * FROM texts QUALIFY docID = MAX(docID) OVER (PARTITION BY edinetCode, periodEnd)),
pairs AS (
  SELECT edinetCode, element_id, periodEnd, docID, LAG(periodEnd) OVER w AS previous_periodEnd, LAG(docID) OVER w AS previous_docID
  FROM (SELECT DISTINCT edinetCode, element_id, periodEnd, docID FROM counted)
  WINDOW w AS (PARTITION BY edinetCode, element_id ORDER BY periodEnd)),
said AS (
  SELECT DISTINCT edinetCode, element_id, periodEnd, trim(part, ' ' || chr(12288) || chr(9)) AS sentence
  FROM (SELECT *, unnest(regexp_split_to_array(replace(value_text, '。', '。' || chr(10)), '[\r\n]')) AS part FROM counted)
  WHERE sentence <> '')
SELECT p.edinetCode, p.element_id, p.periodEnd, p.previous_periodEnd, p.docID, p.previous_docID, 'added' AS change, s.sentence
FROM pairs p JOIN said s USING (edinetCode, element_id, periodEnd)
ANTI JOIN said o ON o.edinetCode = p.edinetCode AND o.element_id = p.element_id AND o.periodEnd = p.previous_periodEnd AND o.sentence = s.sentence
WHERE p.previous_periodEnd IS NOT NULL
UNION ALL
SELECT p.edinetCode, p.element_id, p.periodEnd, p.previous_periodEnd, p.docID, p.previous_docID, 'removed', s.sentence
FROM pairs p JOIN said s ON s.edinetCode = p.edinetCode AND s.element_id = p.element_id AND s.periodEnd = p.previous_periodEnd
ANTI JOIN said o ON o.edinetCode = p.edinetCode AND o.element_id = p.element_id AND o.periodEnd = p.periodEnd AND o.sentence = s.sentence"""

QUERIES = {
    "disclosure_changes": DISCLOSURE_CHANGES,
    "peer_comparison": PEER_COMPARISON,
    "high_growth_odds": HIGH_GROWTH_ODDS,
    "segment_growth": SEGMENT_GROWTH,
    "screen_history": SCREEN_HISTORY,
    "ifrs_revenue_fallback": IFRS_REVENUE_FALLBACK,
    "restated_sales": RESTATED_SALES,
    "company_financial_trend": COMPANY_FINANCIAL_TREND,
    "disclosure_text_table": DISCLOSURE_TEXT_TABLE,
    "growth_mart_build": GROWTH_MART,
    "growth_with_industry": GROWTH_MART,
    "high_growth_companies": HIGH_GROWTH_COMPANIES,
    "annual_report_filter": ANNUAL_REPORT_FILTER,
    "period_backfill": PERIOD_BACKFILL,
    "latest_version": LATEST_VERSION,
    "latest_report": LATEST_REPORT,
    "missing_periods": MISSING_PERIODS,
    "growth_analysis": GROWTH_ANALYSIS,
    "company_newest_snapshot": COMPANY_NEWEST_SNAPSHOT,
    "screen_one_year": SCREEN_ONE_YEAR,
    "screen_four_year_total": SCREEN_FOUR_YEAR_TOTAL,
    "screen_strict": SCREEN_STRICT,
    "screen_counts": SCREEN_COUNTS,
    "sales_size_band": SALES_SIZE_BAND,
    "industry_share": INDUSTRY_SHARE,
    "industry_avg_cagr": INDUSTRY_AVG_CAGR,
    "cagr_ranking": CAGR_RANKING,
    "top_growth": TOP_GROWTH,
    "streak_listing": STREAK_LISTING,
    "sales_increase_ranking": SALES_INCREASE_RANKING,
    "industry_cagr_spread": INDUSTRY_CAGR_SPREAD,
    "revenue_pivot": REVENUE_PIVOT,
    "growth_rates": GROWTH_RATES,
    "cagr": CAGR,
    "consecutive_growth": CONSECUTIVE_GROWTH,
    "amendment_lag": AMENDMENT_LAG,
    "register_changes": REGISTER_CHANGES,
}
