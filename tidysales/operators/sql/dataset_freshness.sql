-- Latest load, latest month with a volume, and that month's coverage, per dataset.
WITH latest AS (SELECT dataset, max(created_at) AS last_created_at,
                       max(year_month) FILTER (WHERE volume IS NOT NULL) AS last_month, count(*) AS rows
                FROM curated_sales GROUP BY dataset),
cov AS (SELECT c.dataset, count(*) AS rows_last_month, count(DISTINCT c.uf) AS states_last_month,
               count(DISTINCT c.product) AS products_last_month, sum(c.volume) AS volume_last_month
        FROM curated_sales c JOIN latest l ON c.dataset = l.dataset AND c.year_month = l.last_month
        WHERE c.volume IS NOT NULL GROUP BY c.dataset)
SELECT l.dataset, l.rows, l.last_created_at, l.last_month, coalesce(rows_last_month, 0) AS rows_last_month,
       coalesce(states_last_month, 0) AS states_last_month, coalesce(products_last_month, 0) AS products_last_month,
       volume_last_month
FROM latest l LEFT JOIN cov ON l.dataset = cov.dataset
