-- Rows, blank cells, missing totals and blank rows per dataset and landed day.
SELECT dataset, ingest_date, count(*) AS rows, CAST(sum(CAST("Jan" IS NULL AS INTEGER) + CAST("Fev" IS NULL AS INTEGER) + CAST("Mar" IS NULL AS INTEGER) + CAST("Abr" IS NULL AS INTEGER) + CAST("Mai" IS NULL AS INTEGER) + CAST("Jun" IS NULL AS INTEGER) + CAST("Jul" IS NULL AS INTEGER) + CAST("Ago" IS NULL AS INTEGER) + CAST("Set" IS NULL AS INTEGER) + CAST("Out" IS NULL AS INTEGER) + CAST("Nov" IS NULL AS INTEGER) + CAST("Dez" IS NULL AS INTEGER)) AS BIGINT) AS null_cells,
       count(*) FILTER (WHERE TOTAL IS NULL) AS null_totals,
       count(*) FILTER (WHERE coalesce("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez") IS NULL) AS empty_rows,
       count(*) FILTER (WHERE ANO IS NULL) AS null_years
FROM raw_sales_wide GROUP BY dataset, ingest_date
