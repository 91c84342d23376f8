-- Each distinct sheet row of a workbook once per unbroken run of landings that hold it.
WITH log AS (SELECT DISTINCT ON (run_id) * FROM extract_runs),
chosen AS (SELECT * FROM (SELECT dataset, source_file, run_date, run_id, row_number() OVER (PARTITION BY dataset, source_file, run_date ORDER BY started_at DESC, run_id DESC) AS rn FROM log WHERE status = 'success') WHERE rn = 1),
kept AS (SELECT r.* FROM raw_sales_wide r JOIN chosen c
ON r.run_id = c.run_id AND r.dataset = c.dataset AND r.source_file = c.source_file AND r.ingest_date = c.run_date),
landings AS (SELECT *, row_number() OVER w AS n, lead(ingest_date) OVER w AS next_date
             FROM (SELECT DISTINCT dataset, source_file, ingest_date FROM kept) WINDOW w AS (PARTITION BY dataset, source_file ORDER BY ingest_date)),
held AS (SELECT DISTINCT dataset, source_file, COMBUSTIVEL, ANO, REGIAO, ESTADO, "Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez", TOTAL, ingest_date, n, next_date FROM kept JOIN landings USING (dataset, source_file, ingest_date)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY dataset, source_file, COMBUSTIVEL, ANO, REGIAO, ESTADO, "Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez", TOTAL ORDER BY n) AS run FROM held)
SELECT dataset, source_file, COMBUSTIVEL, ANO, REGIAO, ESTADO, "Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez", TOTAL, min(ingest_date) AS valid_from, arg_max(struct_pack(d := next_date), n).d AS valid_to
FROM runs GROUP BY dataset, source_file, COMBUSTIVEL, ANO, REGIAO, ESTADO, "Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez", TOTAL, run
