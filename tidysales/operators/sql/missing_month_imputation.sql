-- Every month of each series' reported span; gaps filled on the straight line.
WITH m AS (SELECT dataset, uf, product, year_month, sum(volume) AS v FROM curated_sales WHERE year_month IS NOT NULL AND volume IS NOT NULL GROUP BY ALL),
sp AS (SELECT dataset, uf, product, min(year_month) AS a, max(year_month) AS b FROM m GROUP BY ALL),
cal AS (SELECT dataset, uf, product, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS year_month FROM sp),
j AS (SELECT c.*, m.v, (year(c.year_month) - 2000) * 12 + month(c.year_month) - 1 AS t FROM cal c LEFT JOIN m
      ON c.dataset = m.dataset AND c.uf IS NOT DISTINCT FROM m.uf AND c.product IS NOT DISTINCT FROM m.product
         AND c.year_month = m.year_month),
w AS (SELECT *,
        last_value(v IGNORE NULLS) OVER (PARTITION BY dataset, uf, product ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
        last_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY dataset, uf, product ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
        first_value(v IGNORE NULLS) OVER (PARTITION BY dataset, uf, product ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1,
        first_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY dataset, uf, product ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1
      FROM j)
SELECT dataset, uf, product, year_month,
       coalesce(v, v0 + (v1 - v0) * (t - t0) / (t1 - t0)) AS volume, v IS NULL AS imputed
FROM w
