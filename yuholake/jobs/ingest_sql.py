"""DuckDB SQL for the listing and download-planning jobs."""

from __future__ import annotations

_FIELDS = ["docID", "edinetCode", "filerName", "docDescription", "periodStart", "periodEnd",
           "submitDateTime", "ordinanceCode", "formCode", "docTypeCode", "csvFlag"]
_EXTRACT = ",\n       ".join(f"json_extract_string(entry, '$.{f}') AS {f}" for f in _FIELDS)

LISTING_SCAN = f"""
WITH parsed AS (
    SELECT path, fetch_date, CAST(json_extract(body, '$.results') AS JSON[]) AS results
    FROM listing_responses
    WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
entries AS (
    SELECT path, fetch_date, UNNEST(results) AS entry,
           UNNEST(generate_series(1, len(results))) AS position
    FROM parsed
)
SELECT path, fetch_date, CAST(position AS INTEGER) AS position,
       {_EXTRACT}
FROM entries"""

_SCAN = "WITH scan AS (" + LISTING_SCAN.strip().replace("\n", "\n    ") + "\n)\n"

LISTING_WINDOW = _SCAN + """
SELECT * FROM scan WHERE fetch_date BETWEEN DATE '2026-06-01'
    AND LEAST(DATE '2026-06-01' + INTERVAL 29 DAY, DATE '2026-06-16')"""

_CLASSIFIED = _SCAN.rstrip() + """,
classified AS (
    SELECT path, position,
           CASE WHEN ordinanceCode = '010' AND formCode = '030000' AND docTypeCode = '120'
                     AND csvFlag = '1' THEN 'original'
                WHEN ordinanceCode = '010' AND formCode = '030001' AND docTypeCode = '130'
                THEN 'amendment' END AS kind,
           docID, edinetCode, filerName, docDescription, periodStart, periodEnd, submitDateTime,
           formCode, docTypeCode, fetch_date AS fetchDate
    FROM scan
)
"""

CLASSIFY_FILINGS = _CLASSIFIED + "SELECT * FROM classified WHERE kind IS NOT NULL"

_DEDUP_ORDER = ("submitDateTime DESC NULLS LAST, (kind <> 'original'), fetchDate NULLS LAST, "
                "path NULLS LAST, position NULLS LAST")
INGEST_DEDUP = _CLASSIFIED + f"""
SELECT edinetCode, periodStart, periodEnd, docID, filerName, docDescription, submitDateTime,
       formCode, docTypeCode, fetchDate
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY edinetCode, periodStart, periodEnd
                                   ORDER BY {_DEDUP_ORDER}) AS rn
      FROM classified WHERE kind IS NOT NULL)
WHERE rn = 1"""

DAILY_LISTING_INGEST = _CLASSIFIED + f"""
SELECT docID, edinetCode, filerName, docDescription, periodStart, periodEnd, submitDateTime,
       formCode, docTypeCode, fetchDate
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY edinetCode, periodStart, periodEnd
                                   ORDER BY {_DEDUP_ORDER}) AS rn
      FROM classified WHERE kind IS NOT NULL
        AND fetchDate BETWEEN DATE '2025-01-01' AND DATE '2026-06-30')
WHERE rn = 1"""

DAILY_INTAKE = _SCAN + """
, days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY) t(d)
), per_day AS (
    SELECT fetch_date AS day, COUNT(*) AS entries,
           COUNT(*) FILTER (WHERE ordinanceCode = '010' AND formCode = '030000'
                            AND docTypeCode = '120' AND csvFlag = '1') AS originals
    FROM scan GROUP BY fetch_date
)
SELECT d.day, COALESCE(p.entries, 0) AS entries, COALESCE(p.entries, 0) = 0 AS empty_day,
       COALESCE(p.originals, 0) AS originals,
       SUM(COALESCE(p.originals, 0)) OVER (ORDER BY d.day ROWS UNBOUNDED PRECEDING)::BIGINT
           AS running_originals
FROM days d LEFT JOIN per_day p ON d.day = p.day"""

PENDING_DOCUMENTS = """
SELECT DISTINCT CAST(fetchDate + INTERVAL 1 DAY AS DATE) AS run_date, docID FROM filings f
WHERE docTypeCode IN ('120', '130')
  AND NOT EXISTS (
    SELECT 1 FROM archives a
    WHERE a.length > 0
      AND TRY_CAST(regexp_extract(a.path, 'run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
          = CAST(f.fetchDate + INTERVAL 1 DAY AS DATE)
      AND regexp_extract(a.path, '([^/]+?)(\\.[^./]*)?$', 1) = f.docID)"""

LISTING_DAYS_TO_REFETCH = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY) t(d)),
runs AS (
  SELECT fetch_date AS day, CAST(fetched_at AS DATE) AS last_run, path,
         NOT COALESCE(json_valid(body) AND json_type(TRY_CAST(body AS JSON), '$.results') = 'ARRAY', FALSE) AS bad
  FROM listing_responses
  QUALIFY RANK() OVER (PARTITION BY fetch_date ORDER BY CAST(fetched_at AS DATE) DESC) = 1)
SELECT d.day, CASE WHEN MAX(r.last_run) IS NULL THEN 'missing' ELSE 'unreadable' END AS reason, MAX(r.last_run) AS last_run,
       COALESCE(LIST(r.path ORDER BY r.path) FILTER (WHERE r.bad), []) AS unreadable_paths
FROM days d LEFT JOIN runs r USING (day) GROUP BY d.day
HAVING MAX(r.last_run) IS NULL OR COUNT(*) FILTER (WHERE r.bad) > 0"""

QUERIES = {
    "listing_days_to_refetch": LISTING_DAYS_TO_REFETCH,
    "listing_scan": LISTING_SCAN,
    "listing_window": LISTING_WINDOW,
    "classify_filings": CLASSIFY_FILINGS,
    "ingest_dedup": INGEST_DEDUP,
    "daily_listing_ingest": DAILY_LISTING_INGEST,
    "daily_intake": DAILY_INTAKE,
    "pending_documents": PENDING_DOCUMENTS,
}
