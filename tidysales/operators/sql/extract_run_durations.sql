-- Landing attempts per dataset and run day: outcomes, files and durations.
WITH log AS (SELECT DISTINCT ON (run_id) * FROM extract_runs)
SELECT dataset, run_date, count(DISTINCT run_id) AS attempts,
       count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS stopped,
       count(DISTINCT source_file) AS files,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS avg_seconds,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS max_seconds
FROM log GROUP BY dataset, run_date
