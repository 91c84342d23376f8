-- Workbooks, datasets and days whose last landing attempt failed or stopped.
WITH log AS (SELECT DISTINCT ON (run_id) * FROM extract_runs),
g AS (SELECT run_date, dataset, source_file, count(DISTINCT run_id) AS attempts FROM log GROUP BY ALL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_date, dataset, source_file
                                                     ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn
                        FROM log) WHERE rn = 1),
stale AS (SELECT DISTINCT r.dataset, r.source_file, r.ingest_date FROM raw_sales_wide r JOIN log l
          ON r.run_id = l.run_id AND l.status <> 'success' AND r.dataset = l.dataset
             AND r.source_file = l.source_file AND r.ingest_date = l.run_date)
SELECT last.run_date, last.dataset, last.source_file, last.status AS last_status,
       CASE WHEN last.status = 'running' THEN NULL ELSE last.error END AS last_error,
       g.attempts, stale.dataset IS NOT NULL AS stale_rows
FROM last JOIN g ON last.run_date = g.run_date AND last.dataset = g.dataset AND last.source_file = g.source_file
LEFT JOIN stale ON stale.dataset = last.dataset AND stale.source_file = last.source_file AND stale.ingest_date = last.run_date
WHERE last.status IN ('failed', 'running')
