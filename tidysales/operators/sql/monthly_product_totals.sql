-- National monthly volume of each product.
SELECT dataset, year_month, product, sum(volume) AS volume,
       count(DISTINCT uf) FILTER (WHERE volume IS NOT NULL) AS states, count(*) AS rows
FROM curated_sales WHERE year_month IS NOT NULL GROUP BY dataset, year_month, product
