-- Monthly sales over monthly purchases per known company.
WITH s AS (
    SELECT company_id, CAST(date_trunc('month', doc_date) AS DATE) AS period,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS sales
    FROM sale WHERE doc_date IS NOT NULL GROUP BY 1, 2
),
p AS (
    SELECT company_id, CAST(date_trunc('month', doc_date) AS DATE) AS period,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS purchases
    FROM purchase WHERE doc_date IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.company_id, p.company_id) AS company_id, coalesce(s.period, p.period) AS period,
       s.sales, p.purchases,
       CASE WHEN s.sales IS NULL OR p.purchases IS NULL OR p.purchases = 0 THEN NULL
            ELSE CAST(s.sales AS DOUBLE) / CAST(p.purchases AS DOUBLE) END AS ratio
FROM s FULL OUTER JOIN p ON s.company_id = p.company_id AND s.period = p.period
WHERE coalesce(s.company_id, p.company_id) IN (SELECT company_id FROM company)
