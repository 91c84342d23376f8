-- Least-squares monthly trend of every series (t: months since 2000-01).
WITH m AS (SELECT dataset, uf, product, year_month, sum(volume) AS v FROM curated_sales WHERE year_month IS NOT NULL AND volume IS NOT NULL GROUP BY ALL),
t AS (SELECT *, (year(year_month) - 2000) * 12 + month(year_month) - 1 AS t FROM m)
SELECT dataset, uf, product, count(*) AS months, regr_slope(v, t) AS slope, regr_intercept(v, t) AS intercept,
       CASE WHEN var_pop(v) > 0 THEN regr_r2(v, t) END AS r2
FROM t GROUP BY dataset, uf, product HAVING count(*) >= 2
