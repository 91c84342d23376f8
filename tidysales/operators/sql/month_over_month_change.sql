-- Each series month against the calendar month before it.
WITH m AS (SELECT dataset, uf, product, year_month, sum(volume) AS volume FROM curated_sales
           WHERE year_month IS NOT NULL GROUP BY ALL)
SELECT a.dataset, a.uf, a.product, a.year_month, a.volume, b.volume AS prev_volume, a.volume - b.volume AS change,
       CASE WHEN b.volume <> 0 THEN 100.0 * (a.volume - b.volume) / b.volume END AS change_pct
FROM m a LEFT JOIN m b ON a.dataset = b.dataset AND a.uf IS NOT DISTINCT FROM b.uf
     AND a.product IS NOT DISTINCT FROM b.product AND b.year_month = CAST(a.year_month - INTERVAL 1 MONTH AS DATE)
