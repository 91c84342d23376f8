-- Errors of the forecast over the last twelve months of each series, fitted on its earlier months.
WITH monthly AS (SELECT dataset, uf, product, (year(year_month) - 2000) * 12 + month(year_month) - 1 AS t, sum(volume) AS v
                 FROM curated_sales WHERE year_month IS NOT NULL AND volume IS NOT NULL GROUP BY ALL),
dealt AS (SELECT *, t <= max(t) OVER (PARTITION BY dataset, uf, product) - 12 AS train FROM monthly),
lines AS (SELECT dataset, uf, product, count(*) AS train_months, regr_slope(v, t) AS slope, regr_intercept(v, t) AS intercept
          FROM dealt WHERE train GROUP BY ALL HAVING count(*) >= 2),
fitted AS (SELECT d.*, l.train_months, l.intercept + l.slope * d.t AS trend FROM dealt d JOIN lines l
           ON d.dataset = l.dataset AND d.uf IS NOT DISTINCT FROM l.uf AND d.product IS NOT DISTINCT FROM l.product),
effects AS (SELECT *, coalesce(avg(v - trend) FILTER (train) OVER (PARTITION BY dataset, uf, product, t % 12), 0) AS effect FROM fitted),
tests AS (SELECT e.*, m.v AS naive FROM effects e LEFT JOIN monthly m
          ON m.dataset = e.dataset AND m.uf IS NOT DISTINCT FROM e.uf AND m.product IS NOT DISTINCT FROM e.product AND m.t = e.t - 12 WHERE NOT e.train)
SELECT dataset, uf, product, train_months, count(*) AS test_months, avg(abs(v - trend - effect)) AS mae,
       CASE WHEN sum(abs(v)) <> 0 THEN sum(abs(v - trend - effect)) / sum(abs(v)) END AS wape, avg(abs(v - naive)) AS naive_mae
FROM tests GROUP BY dataset, uf, product, train_months
