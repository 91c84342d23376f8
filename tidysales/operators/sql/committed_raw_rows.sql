-- Raw rows of the latest successful attempt per workbook, dataset and day.
WITH log AS (SELECT DISTINCT ON (run_id) * FROM extract_runs),
chosen AS (SELECT * FROM (SELECT dataset, source_file, run_date, run_id, row_number() OVER (PARTITION BY dataset, source_file, run_date ORDER BY started_at DESC, run_id DESC) AS rn FROM log WHERE status = 'success') WHERE rn = 1)
SELECT r.* FROM raw_sales_wide r JOIN chosen c
ON r.run_id = c.run_id AND r.dataset = c.dataset AND r.source_file = c.source_file AND r.ingest_date = c.run_date
