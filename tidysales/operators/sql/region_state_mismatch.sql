-- (ESTADO, REGIAO) pairs whose state is unknown or whose region is wrong.
WITH sr AS (SELECT upper(regexp_replace(regexp_replace(strip_accents(estado), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k, regiao FROM state_regions),
pairs AS (SELECT ESTADO, REGIAO, count(*) AS rows FROM raw_sales_wide GROUP BY ESTADO, REGIAO)
SELECT p.ESTADO, p.REGIAO, CASE WHEN sr.regiao IS NULL THEN 'unknown_state' ELSE 'wrong_region' END AS issue,
       sr.regiao AS expected_regiao, p.rows
FROM pairs p LEFT JOIN sr ON upper(regexp_replace(regexp_replace(strip_accents(p.ESTADO), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = sr.k
WHERE sr.regiao IS NULL OR p.REGIAO IS NULL OR upper(regexp_replace(regexp_replace(strip_accents(p.REGIAO), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) <> sr.regiao
