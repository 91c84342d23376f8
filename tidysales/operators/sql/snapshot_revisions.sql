-- Month cells a workbook revised between consecutive committed landings.
WITH log AS (SELECT DISTINCT ON (run_id) * FROM extract_runs),
chosen AS (SELECT * FROM (SELECT dataset, source_file, run_date, run_id, row_number() OVER (PARTITION BY dataset, source_file, run_date ORDER BY started_at DESC, run_id DESC) AS rn FROM log WHERE status = 'success') WHERE rn = 1),
landed AS (SELECT DISTINCT r.dataset, r.source_file, r.ingest_date, r.COMBUSTIVEL, r.ANO, r.REGIAO, r.ESTADO, r."Jan", r."Fev", r."Mar", r."Abr", r."Mai", r."Jun", r."Jul", r."Ago", r."Set", r."Out", r."Nov", r."Dez", r."TOTAL"
           FROM raw_sales_wide r JOIN chosen c ON r.run_id = c.run_id AND r.dataset = c.dataset
           AND r.source_file = c.source_file AND r.ingest_date = c.run_date),
single AS (SELECT l.* FROM landed l JOIN (SELECT dataset, source_file, ingest_date, COMBUSTIVEL, ANO, REGIAO, ESTADO FROM landed GROUP BY ALL HAVING count(*) = 1) s
           ON l.dataset = s.dataset AND l.source_file = s.source_file AND l.ingest_date = s.ingest_date
           AND l.COMBUSTIVEL IS NOT DISTINCT FROM s.COMBUSTIVEL AND l.ANO IS NOT DISTINCT FROM s.ANO AND l.REGIAO IS NOT DISTINCT FROM s.REGIAO AND l.ESTADO IS NOT DISTINCT FROM s.ESTADO),
days AS (SELECT dataset, source_file, ingest_date,
                lag(ingest_date) OVER (PARTITION BY dataset, source_file ORDER BY ingest_date) AS prev_ingest_date
         FROM (SELECT DISTINCT dataset, source_file, ingest_date FROM landed)),
pairs AS (SELECT n.dataset, n.source_file, n.ingest_date, d.prev_ingest_date, n.COMBUSTIVEL, n.ANO, n.REGIAO, n.ESTADO,
                 unnest([{'month': 1, 'old_volume': o."Jan", 'new_volume': n."Jan"}, {'month': 2, 'old_volume': o."Fev", 'new_volume': n."Fev"}, {'month': 3, 'old_volume': o."Mar", 'new_volume': n."Mar"}, {'month': 4, 'old_volume': o."Abr", 'new_volume': n."Abr"}, {'month': 5, 'old_volume': o."Mai", 'new_volume': n."Mai"}, {'month': 6, 'old_volume': o."Jun", 'new_volume': n."Jun"}, {'month': 7, 'old_volume': o."Jul", 'new_volume': n."Jul"}, {'month': 8, 'old_volume': o."Ago", 'new_volume': n."Ago"}, {'month': 9, 'old_volume': o."Set", 'new_volume': n."Set"}, {'month': 10, 'old_volume': o."Out", 'new_volume': n."Out"}, {'month': 11, 'old_volume': o."Nov", 'new_volume': n."Nov"}, {'month': 12, 'old_volume': o."Dez", 'new_volume': n."Dez"}]) AS cell
          FROM single n JOIN days d ON n.dataset = d.dataset AND n.source_file = d.source_file AND n.ingest_date = d.ingest_date
          JOIN single o ON o.dataset = n.dataset AND o.source_file = n.source_file AND o.ingest_date = d.prev_ingest_date
           AND o.COMBUSTIVEL IS NOT DISTINCT FROM n.COMBUSTIVEL AND o.ANO IS NOT DISTINCT FROM n.ANO AND o.REGIAO IS NOT DISTINCT FROM n.REGIAO AND o.ESTADO IS NOT DISTINCT FROM n.ESTADO)
SELECT dataset, source_file, ingest_date, prev_ingest_date, COMBUSTIVEL, ANO, REGIAO, ESTADO, CAST(cell.month AS INTEGER) AS month,
       cell.old_volume, cell.new_volume,
       CASE WHEN cell.old_volume IS NOT NULL AND cell.new_volume IS NOT NULL AND cell.old_volume <> cell.new_volume THEN 'changed'
            WHEN cell.old_volume IS NULL AND cell.new_volume IS NOT NULL THEN 'filled'
            WHEN cell.old_volume IS NOT NULL AND cell.new_volume IS NULL THEN 'blanked' END AS change
FROM pairs
WHERE (cell.old_volume IS NULL) <> (cell.new_volume IS NULL) OR cell.old_volume <> cell.new_volume
