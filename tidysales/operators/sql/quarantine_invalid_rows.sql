-- Raw rows with at least one reason to keep them out of the curated table.
SELECT dataset, ingest_date, run_id, source_file, COMBUSTIVEL, ANO, REGIAO, ESTADO, reasons
FROM (SELECT *, list_sort(list_filter([
          CASE WHEN ANO IS NULL THEN 'null_year' END,
          CASE WHEN ANO IS NOT NULL AND (ANO < 1000 OR ANO > year(ingest_date)) THEN 'bad_year' END,
          CASE WHEN coalesce("Jan" < 0, false) OR coalesce("Fev" < 0, false) OR coalesce("Mar" < 0, false) OR coalesce("Abr" < 0, false) OR coalesce("Mai" < 0, false) OR coalesce("Jun" < 0, false) OR coalesce("Jul" < 0, false) OR coalesce("Ago" < 0, false) OR coalesce("Set" < 0, false) OR coalesce("Out" < 0, false) OR coalesce("Nov" < 0, false) OR coalesce("Dez" < 0, false) THEN 'negative_volume' END,
          CASE WHEN (COMBUSTIVEL IS NULL OR regexp_replace(COMBUSTIVEL, '^\s+|\s+$', '', 'g') = '') OR (REGIAO IS NULL OR regexp_replace(REGIAO, '^\s+|\s+$', '', 'g') = '') OR (ESTADO IS NULL OR regexp_replace(ESTADO, '^\s+|\s+$', '', 'g') = '') THEN 'blank_label' END
      ], lambda x: x IS NOT NULL)) AS reasons
      FROM raw_sales_wide)
WHERE len(reasons) > 0
