-- Growth mart: latest annual report per company, its net-sales series, growth
-- measures and the newest register attributes. DuckDB dialect, over views named
-- filings, facts and companies. The named steps (staged, annual, versions,
-- latest, series, growth, newest_company, mart) are reused by the other checks.
WITH staged AS (
    SELECT docID, edinetCode, filerName, docDescription,
           COALESCE(periodStart, TRY_STRPTIME(NULLIF(regexp_extract(docDescription,
               '\(([0-9]{4}/[0-9]{2}/[0-9]{2})－', 1), ''), '%Y/%m/%d')::DATE) AS periodStart,
           COALESCE(periodEnd, TRY_STRPTIME(NULLIF(regexp_extract(docDescription,
               '－([0-9]{4}/[0-9]{2}/[0-9]{2})\)', 1), ''), '%Y/%m/%d')::DATE) AS periodEnd,
           submitDateTime, formCode, docTypeCode, fetchDate
    FROM filings
    WHERE docTypeCode IN ('120', '130') AND formCode IN ('030000', '030001')
),
annual AS (
    SELECT * FROM staged WHERE edinetCode IS NOT NULL
),
versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY edinetCode, periodStart, periodEnd
                                     ORDER BY submitDateTime DESC NULLS LAST, docID DESC NULLS LAST,
                                              fetchDate DESC NULLS LAST, filerName DESC NULLS LAST,
                                              docDescription DESC NULLS LAST, periodStart DESC NULLS LAST,
                                              formCode DESC NULLS LAST, docTypeCode DESC NULLS LAST) AS rn
        FROM annual) WHERE rn = 1
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY edinetCode
                                     ORDER BY periodEnd DESC NULLS LAST, submitDateTime DESC NULLS LAST,
                                              docID DESC NULLS LAST, fetchDate DESC NULLS LAST,
                                              filerName DESC NULLS LAST, docDescription DESC NULLS LAST,
                                              periodStart DESC NULLS LAST, formCode DESC NULLS LAST,
                                              docTypeCode DESC NULLS LAST) AS rn
        FROM versions) WHERE rn = 1
),
sales_facts AS (
    SELECT docID, context_id,
           TRY_CAST(NULLIF(regexp_extract(value_text, '^\s*([+-]?[0-9]+(\.[0-9]*)?)\s*$', 1), '')
                    AS DECIMAL(38, 0))::BIGINT AS v
    FROM facts
    WHERE element_id = 'jpcrp_cor:NetSalesSummaryOfBusinessResults'
      AND context_id IN ('CurrentYearDuration', 'Prior1YearDuration', 'Prior2YearDuration',
                         'Prior3YearDuration', 'Prior4YearDuration', 'Prior5YearDuration')
),
series AS (
    SELECT docID,
           MAX(CASE WHEN context_id = 'Prior5YearDuration' THEN v END) AS sales_5_years_ago,
           MAX(CASE WHEN context_id = 'Prior4YearDuration' THEN v END) AS sales_4_years_ago,
           MAX(CASE WHEN context_id = 'Prior3YearDuration' THEN v END) AS sales_3_years_ago,
           MAX(CASE WHEN context_id = 'Prior2YearDuration' THEN v END) AS sales_2_years_ago,
           MAX(CASE WHEN context_id = 'Prior1YearDuration' THEN v END) AS previous_sales,
           MAX(CASE WHEN context_id = 'CurrentYearDuration' THEN v END) AS current_sales
    FROM sales_facts GROUP BY docID
),
growth AS (
    SELECT l.edinetCode, l.filerName, l.docID, l.periodStart, l.periodEnd,
           s.sales_5_years_ago, s.sales_4_years_ago, s.sales_3_years_ago, s.sales_2_years_ago,
           s.previous_sales, s.current_sales,
           CASE WHEN s.previous_sales <> 0
                THEN CAST(s.current_sales - s.previous_sales AS DOUBLE) / s.previous_sales END
               AS one_year_growth_rate,
           CASE WHEN s.sales_4_years_ago <> 0
                THEN CAST(s.current_sales - s.sales_4_years_ago AS DOUBLE) / s.sales_4_years_ago END
               AS four_year_total_growth_rate,
           CASE WHEN s.current_sales > 0 AND s.sales_4_years_ago > 0
                THEN POWER(CAST(s.current_sales AS DOUBLE) / s.sales_4_years_ago, 1.0 / 4) - 1 END
               AS four_year_cagr,
           CASE WHEN s.sales_5_years_ago <> 0
                THEN CAST(s.current_sales - s.sales_5_years_ago AS DOUBLE) / s.sales_5_years_ago END
               AS five_year_growth_rate,
           COALESCE(s.sales_2_years_ago > 0 AND s.sales_2_years_ago < s.previous_sales
                    AND s.previous_sales < s.current_sales, FALSE) AS two_year_consecutive_growth,
           COALESCE(s.sales_4_years_ago > 0 AND s.sales_4_years_ago < s.sales_3_years_ago
                    AND s.sales_3_years_ago < s.sales_2_years_ago
                    AND s.sales_2_years_ago < s.previous_sales
                    AND s.previous_sales < s.current_sales, FALSE) AS four_year_consecutive_growth
    FROM latest l LEFT JOIN series s ON l.docID = s.docID
),
newest_company AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY edinetCode
                                     ORDER BY loaded_at DESC NULLS LAST, raw_file_name DESC NULLS LAST,
                                              master_filerName DESC NULLS LAST, industry DESC NULLS LAST,
                                              secCode DESC NULLS LAST, fiscal_year_end DESC NULLS LAST,
                                              listing_status DESC NULLS LAST,
                                              has_consolidated DESC NULLS LAST) AS rn
        FROM companies WHERE edinetCode IS NOT NULL) WHERE rn = 1
),
mart AS (
SELECT g.edinetCode, g.filerName, c.industry, c.secCode, c.fiscal_year_end, c.listing_status,
       c.has_consolidated, g.docID, g.periodStart, g.periodEnd,
       g.sales_5_years_ago, g.sales_4_years_ago, g.sales_3_years_ago, g.sales_2_years_ago,
       g.previous_sales, g.current_sales,
       g.one_year_growth_rate, g.four_year_total_growth_rate, g.four_year_cagr, g.five_year_growth_rate,
       g.two_year_consecutive_growth, g.four_year_consecutive_growth
FROM growth g LEFT JOIN newest_company c ON g.edinetCode = c.edinetCode
)
SELECT * FROM mart
