"""DuckDB SQL for the data-quality jobs, used to test them."""

from __future__ import annotations

from yuholake.jobs.growth_sql import MART_STEPS

_DISTINCT = """(SELECT DISTINCT docID, element_id, item_name, context_id, relative_year,
                 consolidated_type, period_type, unit_name, value_text FROM facts)"""

DISTINCT_FACTS = "SELECT * FROM " + _DISTINCT

FACTS_PER_DOCUMENT = """
SELECT docID, COUNT(*) AS fact_count FROM facts GROUP BY docID
ORDER BY fact_count DESC, docID LIMIT 10"""

DUPLICATE_FILING_IDS = """
SELECT docID, row_count,
       CAST(ROW_NUMBER() OVER (ORDER BY row_count DESC, docID) AS INTEGER) AS rank
FROM (SELECT docID, COUNT(*) AS row_count FROM filings WHERE docID IS NOT NULL
      GROUP BY docID HAVING COUNT(*) > 1)"""

DUPLICATE_LATEST_COMPANIES = MART_STEPS + """
SELECT edinetCode, filerName, COUNT(*) AS row_count FROM latest
GROUP BY edinetCode, filerName HAVING COUNT(*) > 1"""

DUPLICATE_FACT_KEYS = """
SELECT docID, item_name, context_id, value_text, element_id, COUNT(*) AS row_count FROM facts
GROUP BY docID, item_name, context_id, value_text, element_id HAVING COUNT(*) > 1"""

DUPLICATE_FACT_VALUES = """
SELECT docID, item_name, value_text, COUNT(*) AS row_count FROM facts
GROUP BY docID, item_name, value_text HAVING COUNT(*) > 1
ORDER BY row_count DESC, docID NULLS FIRST, item_name NULLS FIRST, value_text NULLS FIRST LIMIT 10"""

_ROW_KEY = ("docID, element_id, item_name, context_id, relative_year, consolidated_type, "
            "period_type, value_text")
_ROW_ORDER = ("row_count DESC, docID NULLS FIRST, element_id NULLS FIRST, context_id NULLS FIRST, "
              "value_text NULLS FIRST, item_name NULLS FIRST, relative_year NULLS FIRST, "
              "consolidated_type NULLS FIRST, period_type NULLS FIRST")
DUPLICATE_FACT_ROWS_BEFORE_AFTER = f"""
(SELECT 'raw' AS stage, docID, element_id, context_id, value_text, row_count FROM (
    SELECT {_ROW_KEY}, COUNT(*) AS row_count FROM facts GROUP BY ALL HAVING COUNT(*) > 1
    ORDER BY {_ROW_ORDER} LIMIT 10))
UNION ALL
(SELECT 'distinct', docID, element_id, context_id, value_text, row_count FROM (
    SELECT {_ROW_KEY}, COUNT(*) AS row_count FROM {_DISTINCT} GROUP BY ALL HAVING COUNT(*) > 1
    ORDER BY {_ROW_ORDER} LIMIT 10))"""

NULL_PROFILE = f"""
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE docID IS NULL) AS null_docID,
       COUNT(*) FILTER (WHERE item_name IS NULL) AS null_item_name,
       COUNT(*) FILTER (WHERE element_id IS NULL) AS null_element_id,
       COUNT(*) FILTER (WHERE value_text IS NULL) AS null_value_text
FROM {_DISTINCT}"""

METRIC_COVERAGE = MART_STEPS + """
SELECT COUNT(*) AS total_companies, COUNT(current_sales) AS current_sales,
       COUNT(previous_sales) AS previous_sales, COUNT(sales_4_years_ago) AS sales_4_years_ago,
       COUNT(one_year_growth_rate) AS one_year_growth_rate,
       COUNT(four_year_total_growth_rate) AS four_year_total_growth_rate,
       COUNT(four_year_cagr) AS four_year_cagr
FROM growth"""

NON_NUMERIC_VALUES = f"""
SELECT value_text, COUNT(*) AS row_count FROM {_DISTINCT}
WHERE value_text IS NOT NULL
  AND NOT regexp_full_match(value_text,
        '[ \\t\\n\\r\\f\\x0B]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?[ \\t\\n\\r\\f\\x0B]*')
GROUP BY value_text ORDER BY row_count DESC, value_text LIMIT 20"""

NOT_NULL_VIOLATIONS = MART_STEPS + """
SELECT 'staging.docID' AS check_name,
       (SELECT COUNT(*) FROM filings WHERE docTypeCode IN ('120', '130')
          AND formCode IN ('030000', '030001') AND docID IS NULL) AS violations
UNION ALL SELECT 'staging.edinetCode',
       (SELECT COUNT(*) FROM filings WHERE docTypeCode IN ('120', '130')
          AND formCode IN ('030000', '030001') AND edinetCode IS NULL)
UNION ALL SELECT 'revenue.docID', (SELECT COUNT(*) FROM (SELECT DISTINCT docID FROM facts) WHERE docID IS NULL)
UNION ALL SELECT 'growth.edinetCode', (SELECT COUNT(*) FROM growth WHERE edinetCode IS NULL)
UNION ALL SELECT 'mart.edinetCode', (SELECT COUNT(*) FROM mart WHERE edinetCode IS NULL)"""

UNIQUE_VIOLATIONS = """
SELECT docID, COUNT(*) AS row_count FROM (SELECT DISTINCT docID FROM facts)
WHERE docID IS NOT NULL GROUP BY docID HAVING COUNT(*) > 1"""

RECENT_LOADS = """
(SELECT 'filings' AS table_name, docID, raw_file_name, loaded_at FROM filings
 ORDER BY loaded_at DESC NULLS LAST, docID NULLS FIRST, raw_file_name NULLS FIRST LIMIT 10)
UNION ALL
(SELECT 'facts', docID, raw_file_name, loaded_at FROM facts
 ORDER BY loaded_at DESC NULLS LAST, docID NULLS FIRST, raw_file_name NULLS FIRST,
          element_id NULLS FIRST, context_id NULLS FIRST LIMIT 10)"""

TABLE_COUNTS = """
SELECT 'listing_responses' AS table_name, COUNT(*) AS row_count FROM listing_responses
UNION ALL SELECT 'filings', COUNT(*) FROM filings
UNION ALL SELECT 'facts', COUNT(*) FROM facts
UNION ALL SELECT 'companies', COUNT(*) FROM companies
UNION ALL SELECT 'register_files', COUNT(*) FROM register_files
UNION ALL SELECT 'archives', COUNT(*) FROM archives"""

AMENDMENTS_WITHOUT_FACTS = MART_STEPS + """
SELECT l.edinetCode, l.docID, l.docTypeCode, COALESCE(l.docTypeCode = '130', FALSE) AS is_amendment
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.docID = l.docID
                  AND f.element_id = 'jpcrp_cor:NetSalesSummaryOfBusinessResults')"""

QUERIES = {
    "distinct_facts": DISTINCT_FACTS,
    "facts_per_document": FACTS_PER_DOCUMENT,
    "duplicate_filing_ids": DUPLICATE_FILING_IDS,
    "duplicate_latest_companies": DUPLICATE_LATEST_COMPANIES,
    "duplicate_fact_keys": DUPLICATE_FACT_KEYS,
    "duplicate_fact_values": DUPLICATE_FACT_VALUES,
    "duplicate_fact_rows_before_after": DUPLICATE_FACT_ROWS_BEFORE_AFTER,
    "null_profile": NULL_PROFILE,
    "metric_coverage": METRIC_COVERAGE,
    "non_numeric_values": NON_NUMERIC_VALUES,
    "not_null_violations": NOT_NULL_VIOLATIONS,
    "unique_violations": UNIQUE_VIOLATIONS,
    "recent_loads": RECENT_LOADS,
    "table_counts": TABLE_COUNTS,
    "amendments_without_facts": AMENDMENTS_WITHOUT_FACTS,
}
