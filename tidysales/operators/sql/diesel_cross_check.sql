-- Diesel in the oil-derivative dataset against the diesel dataset, per state and month.
WITH v AS (SELECT * FROM curated_sales WHERE year_month IS NOT NULL AND volume IS NOT NULL),
o AS (SELECT uf, year_month, sum(volume) AS oil_diesel_volume FROM v
      WHERE dataset = 'sales_of_oil_derivative_fuels' AND upper(regexp_replace(regexp_replace(nfc_normalize(product), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'ÓLEO DIESEL (M3)' GROUP BY ALL),
d AS (SELECT uf, year_month, sum(volume) AS diesel_volume FROM v WHERE dataset = 'sales_of_diesel' GROUP BY ALL)
SELECT CASE WHEN o.year_month IS NOT NULL THEN o.uf ELSE d.uf END AS uf,
       coalesce(o.year_month, d.year_month) AS year_month, oil_diesel_volume, diesel_volume,
       oil_diesel_volume - diesel_volume AS difference
FROM o FULL OUTER JOIN d ON o.uf IS NOT DISTINCT FROM d.uf AND o.year_month = d.year_month
