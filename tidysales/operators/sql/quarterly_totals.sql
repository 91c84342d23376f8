-- Quarterly volume of each product in each state.
SELECT dataset, uf, product, CAST(year(year_month) AS INTEGER) AS ano, CAST(quarter(year_month) AS INTEGER) AS quarter,
       sum(volume) AS volume, count(DISTINCT year_month) FILTER (WHERE volume IS NOT NULL) AS months_reported
FROM curated_sales WHERE year_month IS NOT NULL GROUP BY ALL
