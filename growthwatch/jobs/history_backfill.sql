-- Purchases history rebuilt from the facts for 2024-01 .. 2026-10, each month
-- stamped at midnight of the first day of the following month.
SELECT 'purchases' AS metric, p.company_id, c.tax_id,
       CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
       CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value,
       CAST(CAST(date_trunc('month', p.doc_date) AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP) AS snapshot_ts
FROM purchase p
JOIN company c ON c.company_id = p.company_id
WHERE c.tax_id IS NOT NULL
  AND p.doc_date BETWEEN DATE '2024-01-01' AND DATE '2026-10-31'
GROUP BY 1, 2, 3, 4, 6
