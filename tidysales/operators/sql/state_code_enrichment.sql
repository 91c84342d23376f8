-- Long rows with the two-letter state code and region of their state.
WITH sr AS (SELECT upper(regexp_replace(regexp_replace(strip_accents(estado), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k, uf AS uf_code, regiao FROM state_regions)
SELECT c.dataset, c.year_month, c.uf, c.product, c.unit, c.volume, c.created_at, sr.uf_code, sr.regiao
FROM curated_sales c LEFT JOIN sr ON upper(regexp_replace(regexp_replace(strip_accents(c.uf), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = sr.k
