-- The latest landed value of every workbook month cell.
WITH cells AS (
  SELECT dataset, source_file, COMBUSTIVEL, ANO, REGIAO, ESTADO, CAST(list_position(['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'], mes) AS INTEGER) AS month,
         volume, landed_at, ingest_date, run_id
  FROM raw_sales_wide UNPIVOT INCLUDE NULLS (volume FOR mes IN ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")))
SELECT dataset, source_file, COMBUSTIVEL, ANO, REGIAO, ESTADO, month, volume, landed_at, ingest_date, run_id
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, source_file, COMBUSTIVEL, ANO, REGIAO, ESTADO, month
                                   ORDER BY landed_at DESC, run_id DESC, volume DESC NULLS LAST) AS rn
      FROM cells)
WHERE rn = 1
