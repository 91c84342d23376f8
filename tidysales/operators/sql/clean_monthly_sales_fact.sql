-- National fact per state code, normalised product label and month, over current landings.
WITH log AS (SELECT DISTINCT ON (run_id) * FROM extract_runs),
chosen AS (SELECT * FROM (SELECT dataset, source_file, run_date, run_id, row_number() OVER (PARTITION BY dataset, source_file, run_date ORDER BY started_at DESC, run_id DESC) AS rn FROM log WHERE status = 'success') WHERE rn = 1),
triples AS (SELECT DISTINCT dataset, source_file, ingest_date FROM raw_sales_wide),
eligible AS (SELECT c.* FROM chosen c JOIN triples t
             ON c.dataset = t.dataset AND c.source_file = t.source_file AND c.run_date = t.ingest_date),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, source_file ORDER BY run_date DESC) AS rn2
                       FROM eligible) WHERE rn2 = 1),
cur_rows AS (SELECT r.* FROM raw_sales_wide r JOIN cur c
             ON r.run_id = c.run_id AND r.dataset = c.dataset AND r.source_file = c.source_file AND r.ingest_date = c.run_date),
cur_long AS (SELECT dataset, source_file, ingest_date,
                    CASE WHEN ANO BETWEEN 1000 AND 9999
                         THEN make_date(ANO, list_position(['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'], mes), 1) END AS year_month,
                    ESTADO AS uf, COMBUSTIVEL AS product, 'm3' AS unit, volume
             FROM cur_rows UNPIVOT INCLUDE NULLS (volume FOR mes IN ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"))),
sr AS (SELECT upper(regexp_replace(regexp_replace(strip_accents(estado), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k, uf AS uf_code FROM state_regions)
SELECT l.dataset, l.year_month, sr.uf_code, upper(regexp_replace(regexp_replace(nfc_normalize(l.product), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS product_key,
       sum(l.volume) AS volume, count(DISTINCT l.source_file) AS files, count(*) AS rows
FROM cur_long l JOIN sr ON upper(regexp_replace(regexp_replace(strip_accents(l.uf), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = sr.k
WHERE l.year_month IS NOT NULL
GROUP BY ALL
