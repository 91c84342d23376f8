-- Every raw row as twelve (mes, volume) rows, NULL cells kept.
SELECT COMBUSTIVEL AS combustivel, ANO AS ano, REGIAO AS regiao, ESTADO AS estado, lower(mes) AS mes, volume
FROM raw_sales_wide
UNPIVOT INCLUDE NULLS (volume FOR mes IN ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"))
