-- Unpivoted raw rows with their 'year-month' label.
SELECT *, CAST(ano AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS label FROM (SELECT COMBUSTIVEL AS combustivel, ANO AS ano, REGIAO AS regiao, ESTADO AS estado, lower(mes) AS mes, volume,
       CAST(nullif(list_position(['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'], lower(mes)), 0) AS INTEGER) AS month
FROM raw_sales_wide UNPIVOT INCLUDE NULLS (volume FOR mes IN ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")))
