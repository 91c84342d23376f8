-- National volume of every sales month as known at each month's end that has landings.
WITH log AS (SELECT DISTINCT ON (run_id) * FROM extract_runs),
chosen AS (SELECT * FROM (SELECT dataset, source_file, run_date, run_id, row_number() OVER (PARTITION BY dataset, source_file, run_date ORDER BY started_at DESC, run_id DESC) AS rn FROM log WHERE status = 'success') WHERE rn = 1),
kept AS (SELECT r.* FROM raw_sales_wide r JOIN chosen c
ON r.run_id = c.run_id AND r.dataset = c.dataset AND r.source_file = c.source_file AND r.ingest_date = c.run_date),
month_ends AS (SELECT DISTINCT last_day(ingest_date) AS as_of FROM kept),
known AS (SELECT dataset, source_file, as_of, max(ingest_date) AS ingest_date
          FROM (SELECT DISTINCT dataset, source_file, ingest_date FROM kept) JOIN month_ends ON ingest_date <= as_of GROUP BY ALL),
cells AS (SELECT * FROM (SELECT * FROM kept WHERE ANO BETWEEN 1000 AND 9999)
          UNPIVOT (volume FOR mes IN ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"))),
totals AS (SELECT dataset, upper(regexp_replace(regexp_replace(nfc_normalize(COMBUSTIVEL), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS product_key,
                  make_date(ANO, list_position(['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'], mes), 1) AS year_month,
                  as_of, sum(volume) AS volume, count(DISTINCT source_file) AS workbooks
           FROM cells JOIN known USING (dataset, source_file, ingest_date) GROUP BY ALL),
numbered AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS place FROM month_ends)
SELECT t.*, p.volume AS previous_volume
FROM totals t JOIN numbered n USING (as_of) LEFT JOIN (SELECT * FROM totals JOIN numbered USING (as_of)) p
ON p.place = n.place - 1 AND p.dataset = t.dataset AND p.year_month = t.year_month AND p.product_key IS NOT DISTINCT FROM t.product_key
