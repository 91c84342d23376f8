-- Keys of the published table held by two or more rows.
SELECT dataset, year_month, uf, product, count(*) AS rows, count(DISTINCT volume) AS distinct_volumes,
       min(volume) AS min_volume, max(volume) AS max_volume, count(*) FILTER (WHERE volume IS NULL) AS null_volumes
FROM curated_sales WHERE year_month IS NOT NULL
GROUP BY dataset, year_month, uf, product HAVING count(*) > 1
