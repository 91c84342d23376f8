-- Day-over-day change in landed rows per dataset.
WITH c AS (SELECT dataset, ingest_date, count(*) AS rows FROM raw_sales_wide GROUP BY dataset, ingest_date)
SELECT dataset, ingest_date, rows,
       lag(ingest_date) OVER w AS prev_ingest_date, lag(rows) OVER w AS prev_rows, rows - lag(rows) OVER w AS change
FROM c WINDOW w AS (PARTITION BY dataset ORDER BY ingest_date)
