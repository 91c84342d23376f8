-- Keys where the published table and the current committed landings disagree.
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
a AS (SELECT dataset, year_month, uf, product, sum(volume) AS curated_volume FROM curated_sales
      WHERE year_month IS NOT NULL GROUP BY ALL),
b AS (SELECT dataset, year_month, uf, product, sum(volume) AS current_volume FROM cur_long
      WHERE year_month IS NOT NULL GROUP BY ALL),
j AS (SELECT CASE WHEN a.dataset IS NOT NULL THEN a.dataset ELSE b.dataset END AS dataset,
             CASE WHEN a.dataset IS NOT NULL THEN a.year_month ELSE b.year_month END AS year_month,
             CASE WHEN a.dataset IS NOT NULL THEN a.uf ELSE b.uf END AS uf,
             CASE WHEN a.dataset IS NOT NULL THEN a.product ELSE b.product END AS product,
             curated_volume, current_volume,
             CASE WHEN b.dataset IS NULL THEN 'only_curated'
                  WHEN a.dataset IS NULL THEN 'only_current'
                  WHEN (curated_volume IS NULL) <> (current_volume IS NULL)
                       OR abs(curated_volume - current_volume) > 0.001 THEN 'changed' END AS status
      FROM a FULL OUTER JOIN b ON a.dataset = b.dataset AND a.year_month = b.year_month
           AND a.uf IS NOT DISTINCT FROM b.uf AND a.product IS NOT DISTINCT FROM b.product)
SELECT * FROM j WHERE status IS NOT NULL
