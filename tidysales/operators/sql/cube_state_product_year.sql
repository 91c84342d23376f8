-- Yearly volume totals at every level of state, product and year, per dataset.
SELECT dataset,
       CASE grouping(uf, product, ano) WHEN 0 THEN 'uf,product,ano' WHEN 2 THEN 'uf,ano' WHEN 4 THEN 'product,ano'
            WHEN 6 THEN 'ano' WHEN 7 THEN 'total' END AS level,
       uf, product, ano, sum(volume) AS volume, count(*) AS rows
FROM (SELECT dataset, uf, product, CAST(year(year_month) AS INTEGER) AS ano, volume FROM curated_sales
      WHERE year_month IS NOT NULL AND volume IS NOT NULL)
GROUP BY GROUPING SETS ((dataset, uf, product, ano), (dataset, uf, ano), (dataset, product, ano), (dataset, ano), (dataset))
