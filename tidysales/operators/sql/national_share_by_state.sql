-- Each state's share of the national yearly volume of a product.
WITH a AS (SELECT dataset, product, CAST(year(year_month) AS INTEGER) AS ano, uf, sum(volume) AS v FROM curated_sales WHERE year_month IS NOT NULL AND volume IS NOT NULL  GROUP BY ALL),
n AS (SELECT *, sum(v) OVER (PARTITION BY dataset, product, ano) AS national_volume FROM a)
SELECT dataset, product, ano, uf, v AS state_volume, national_volume,
       CASE WHEN national_volume <> 0 THEN v / national_volume END AS share
FROM n
