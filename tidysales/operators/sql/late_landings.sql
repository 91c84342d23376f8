-- Runs that wrote their rows on a later UTC day than their landing day.
SELECT run_id, dataset, source_file, ingest_date, landed_at,
       CAST(date_diff('day', ingest_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late, rows
FROM (SELECT run_id, dataset, source_file, ingest_date, max(landed_at) AS landed_at, count(*) AS rows
      FROM raw_sales_wide GROUP BY run_id, dataset, source_file, ingest_date)
WHERE CAST(timezone('UTC', landed_at) AS DATE) > ingest_date
