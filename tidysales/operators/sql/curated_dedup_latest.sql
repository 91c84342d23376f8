-- Rows written by the latest run of each key of the published table.
SELECT dataset, year_month, uf, product, unit, volume, created_at FROM (
  SELECT *, max(created_at) OVER (PARTITION BY dataset, year_month, uf, product) AS latest FROM curated_sales)
WHERE created_at = latest
