-- Wide yearly rows, one column per month, rebuilt from the published long table.
SELECT *, CASE WHEN coalesce("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez") IS NOT NULL THEN coalesce("Jan", 0) + coalesce("Fev", 0) + coalesce("Mar", 0) + coalesce("Abr", 0) + coalesce("Mai", 0) + coalesce("Jun", 0) + coalesce("Jul", 0) + coalesce("Ago", 0) + coalesce("Set", 0) + coalesce("Out", 0) + coalesce("Nov", 0) + coalesce("Dez", 0) END AS total FROM (
SELECT dataset, uf, product, CAST(year(year_month) AS INTEGER) AS ano,
       sum(volume) FILTER (WHERE month(year_month) = 1) AS "Jan",
       sum(volume) FILTER (WHERE month(year_month) = 2) AS "Fev",
       sum(volume) FILTER (WHERE month(year_month) = 3) AS "Mar",
       sum(volume) FILTER (WHERE month(year_month) = 4) AS "Abr",
       sum(volume) FILTER (WHERE month(year_month) = 5) AS "Mai",
       sum(volume) FILTER (WHERE month(year_month) = 6) AS "Jun",
       sum(volume) FILTER (WHERE month(year_month) = 7) AS "Jul",
       sum(volume) FILTER (WHERE month(year_month) = 8) AS "Ago",
       sum(volume) FILTER (WHERE month(year_month) = 9) AS "Set",
       sum(volume) FILTER (WHERE month(year_month) = 10) AS "Out",
       sum(volume) FILTER (WHERE month(year_month) = 11) AS "Nov",
       sum(volume) FILTER (WHERE month(year_month) = 12) AS "Dez"
FROM curated_sales WHERE year_month IS NOT NULL GROUP BY ALL)
