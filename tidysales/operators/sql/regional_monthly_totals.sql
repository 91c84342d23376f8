-- Monthly volume per region, states assigned by folded name.
WITH sr AS (SELECT upper(regexp_replace(regexp_replace(strip_accents(estado), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k, estado, regiao FROM state_regions)
SELECT c.dataset, sr.regiao, c.year_month, sum(c.volume) AS volume, count(DISTINCT sr.estado) AS states
FROM curated_sales c LEFT JOIN sr ON upper(regexp_replace(regexp_replace(strip_accents(c.uf), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = sr.k
WHERE c.year_month IS NOT NULL GROUP BY ALL
