-- All landed rows: the sheet columns without TOTAL.
SELECT COMBUSTIVEL, ANO, REGIAO, ESTADO, "Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez" FROM raw_sales_wide
