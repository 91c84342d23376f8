-- The landed raw table as stored.
SELECT * FROM raw_sales_wide
