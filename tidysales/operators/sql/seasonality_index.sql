-- Each calendar month's share of a product's volume over all years and states.
WITH v AS (SELECT * FROM curated_sales WHERE year_month IS NOT NULL AND volume IS NOT NULL),
p AS (SELECT DISTINCT dataset, product FROM v),
mm AS (SELECT dataset, product, month(year_month) AS month, sum(volume) AS s FROM v GROUP BY ALL),
grid AS (SELECT p.dataset, p.product, r.month FROM p, range(1, 13) AS r(month)),
g AS (SELECT grid.dataset, grid.product, grid.month, coalesce(mm.s, 0) AS month_volume FROM grid
      LEFT JOIN mm ON grid.dataset = mm.dataset AND grid.product IS NOT DISTINCT FROM mm.product AND grid.month = mm.month),
t AS (SELECT *, sum(month_volume) OVER (PARTITION BY dataset, product) AS total FROM g)
SELECT dataset, product, CAST(month AS INTEGER) AS month, month_volume,
       CASE WHEN total <> 0 THEN month_volume / total END AS share,
       CASE WHEN total <> 0 THEN 12 * month_volume / total END AS season_index
FROM t
