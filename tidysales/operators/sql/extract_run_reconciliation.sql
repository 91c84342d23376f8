-- Logged row counts of each run against the raw rows stored under its id.
WITH log AS (SELECT DISTINCT ON (run_id) run_id, status, rows_landed FROM extract_runs),
f AS (SELECT run_id, count(*) AS rows_found FROM raw_sales_wide GROUP BY run_id)
SELECT coalesce(log.run_id, f.run_id) AS run_id, status, rows_landed, coalesce(rows_found, 0) AS rows_found,
       CASE WHEN rows_landed IS NOT NULL THEN rows_landed = coalesce(rows_found, 0) END AS matches
FROM log FULL OUTER JOIN f ON log.run_id = f.run_id
