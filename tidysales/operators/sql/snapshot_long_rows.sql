-- Long rows of every raw row with its dataset and day, without the load time.
SELECT dataset, ingest_date,
       CASE WHEN ANO BETWEEN 1000 AND 9999
            THEN make_date(ANO, list_position(['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'], mes), 1) END AS year_month,
       ESTADO AS uf, COMBUSTIVEL AS product, 'm3' AS unit, volume
FROM raw_sales_wide UNPIVOT INCLUDE NULLS (volume FOR mes IN ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"))
