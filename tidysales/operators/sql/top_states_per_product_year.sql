-- The five states with the largest yearly volume of each product, ties kept.
WITH a AS (SELECT dataset, product, CAST(year(year_month) AS INTEGER) AS ano, uf, sum(volume) AS v FROM curated_sales WHERE year_month IS NOT NULL AND volume IS NOT NULL AND uf IS NOT NULL GROUP BY ALL)
SELECT dataset, product, ano, uf, annual_volume, rank FROM (
  SELECT dataset, product, ano, uf, v AS annual_volume,
         CAST(rank() OVER (PARTITION BY dataset, product, ano ORDER BY v DESC) AS INTEGER) AS rank FROM a)
WHERE rank <= 5
