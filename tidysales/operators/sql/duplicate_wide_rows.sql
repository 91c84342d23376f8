-- Raw rows identical in every column, with the number of copies.
SELECT *, count(*) AS copies FROM raw_sales_wide GROUP BY ALL HAVING count(*) > 1
