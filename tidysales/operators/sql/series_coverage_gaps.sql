-- First and last reported month of every series and the months missing between.
SELECT dataset, uf, product, min(year_month) AS first_month, max(year_month) AS last_month,
       CAST(date_diff('month', min(year_month), max(year_month)) + 1 AS INTEGER) AS span_months,
       count(DISTINCT year_month) AS reported_months,
       date_diff('month', min(year_month), max(year_month)) + 1 - count(DISTINCT year_month) AS missing_months
FROM curated_sales WHERE year_month IS NOT NULL AND volume IS NOT NULL GROUP BY dataset, uf, product
