-- Series months far from the series median, in scaled median absolute deviations.
WITH m AS (SELECT dataset, uf, product, year_month, sum(volume) AS v FROM curated_sales WHERE year_month IS NOT NULL AND volume IS NOT NULL GROUP BY ALL),
md AS (SELECT *, median(v) OVER s AS med, count(*) OVER s AS n FROM m WINDOW s AS (PARTITION BY dataset, uf, product)),
mad AS (SELECT *, median(abs(v - med)) OVER (PARTITION BY dataset, uf, product) AS mad FROM md)
SELECT dataset, uf, product, year_month, v AS value, med AS median, mad, (v - med) / (1.4826 * mad) AS score
FROM mad WHERE n >= 12 AND mad > 0 AND abs(v - med) > 5 * 1.4826 * mad
