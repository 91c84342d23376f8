-- Dated storage prefix and object path of every landed snapshot.
SELECT dataset, ingest_date, 'raw/fuel_sales/' || strftime(ingest_date, '%Y/%m/%d') || '/' AS prefix,
       'raw/fuel_sales/' || strftime(ingest_date, '%Y/%m/%d') || '/' || dataset || '.parquet' AS object_path,
       count(*) AS rows
FROM raw_sales_wide GROUP BY dataset, ingest_date
