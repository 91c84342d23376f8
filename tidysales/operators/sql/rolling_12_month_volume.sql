-- Trailing twelve-calendar-month volume of every series.
WITH m AS (SELECT dataset, uf, product, year_month, sum(volume) AS volume FROM curated_sales WHERE year_month IS NOT NULL GROUP BY ALL)
SELECT a.dataset, a.uf, a.product, a.year_month, sum(b.volume) AS rolling_volume, count(b.volume) AS months_in_window
FROM m a JOIN m b ON a.dataset = b.dataset AND a.uf IS NOT DISTINCT FROM b.uf AND a.product IS NOT DISTINCT FROM b.product AND b.year_month > CAST(a.year_month - INTERVAL 12 MONTH AS DATE) AND b.year_month <= a.year_month
GROUP BY a.dataset, a.uf, a.product, a.year_month
