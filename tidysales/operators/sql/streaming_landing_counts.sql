-- Landed rows per dataset and day, on time (at most one UTC day after ingest_date) and late.
SELECT dataset, ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', ingest_date, CAST(timezone('UTC', landed_at) AS DATE)) <= 1) AS on_time_rows,
       count(*) FILTER (WHERE date_diff('day', ingest_date, CAST(timezone('UTC', landed_at) AS DATE)) > 1) AS late_rows,
       count(DISTINCT run_id) AS runs
FROM raw_sales_wide GROUP BY dataset, ingest_date
