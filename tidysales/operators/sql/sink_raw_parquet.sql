-- Raw rows after a Parquet write and read: the same rows, TOTAL included.
SELECT * FROM raw_sales_wide
