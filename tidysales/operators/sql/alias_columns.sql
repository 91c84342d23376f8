-- All landed rows, lower-cased, with uf and product copies.
SELECT COMBUSTIVEL AS combustivel, ANO AS ano, REGIAO AS regiao, ESTADO AS estado, "Jan" AS jan, "Fev" AS fev, "Mar" AS mar, "Abr" AS abr, "Mai" AS mai, "Jun" AS jun, "Jul" AS jul, "Ago" AS ago, "Set" AS "set", "Out" AS "out", "Nov" AS nov, "Dez" AS dez, ESTADO AS uf, COMBUSTIVEL AS product FROM raw_sales_wide
