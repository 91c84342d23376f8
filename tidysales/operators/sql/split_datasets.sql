-- Rows stored per dataset and landed day.
SELECT dataset, ingest_date, count(*) AS rows FROM raw_sales_wide GROUP BY dataset, ingest_date
