-- Share of each product in its state's monthly volume.
WITH p AS (SELECT dataset, uf, year_month, product, sum(volume) AS volume FROM curated_sales
           WHERE year_month IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(volume) OVER (PARTITION BY dataset, uf, year_month) AS state_volume FROM p)
SELECT dataset, uf, year_month, product, volume, state_volume,
       CASE WHEN volume IS NOT NULL AND state_volume <> 0 THEN volume / state_volume END AS share
FROM s
