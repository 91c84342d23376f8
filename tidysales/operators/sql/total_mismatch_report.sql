-- Raw rows whose TOTAL disagrees with the sum of their month cells.
SELECT dataset, ingest_date, run_id, source_file, COMBUSTIVEL, ANO, REGIAO, ESTADO, TOTAL, month_sum,
       TOTAL - month_sum AS difference
FROM (SELECT *, CASE WHEN coalesce("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez") IS NOT NULL THEN coalesce("Jan", 0) + coalesce("Fev", 0) + coalesce("Mar", 0) + coalesce("Abr", 0) + coalesce("Mai", 0) + coalesce("Jun", 0) + coalesce("Jul", 0) + coalesce("Ago", 0) + coalesce("Set", 0) + coalesce("Out", 0) + coalesce("Nov", 0) + coalesce("Dez", 0) END AS month_sum FROM raw_sales_wide)
WHERE ((TOTAL IS NULL) <> (month_sum IS NULL))
   OR (TOTAL IS NOT NULL AND month_sum IS NOT NULL AND abs(TOTAL - month_sum) > 0.01)
