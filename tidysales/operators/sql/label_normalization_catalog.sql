-- Distinct product and state labels with their label key, counts and variants.
WITH l AS (SELECT 'product' AS kind, COMBUSTIVEL AS label, count(*) AS rows FROM raw_sales_wide
           WHERE COMBUSTIVEL IS NOT NULL GROUP BY COMBUSTIVEL
           UNION ALL
           SELECT 'state', ESTADO, count(*) FROM raw_sales_wide WHERE ESTADO IS NOT NULL GROUP BY ESTADO),
k AS (SELECT *, upper(regexp_replace(regexp_replace(nfc_normalize(label), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS label_key FROM l)
SELECT kind, label, label_key, rows, count(*) OVER (PARTITION BY kind, label_key) AS variants FROM k
