-- Purchase and sale value posted on or after the first day of the second
-- month after its document month, per source, known company and month.
SELECT 'purchase' AS source, p.company_id, CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
       count(*) AS late_rows, CAST(sum(p.amount) AS DECIMAL(28, 2)) AS late_value
FROM purchase p
WHERE p.doc_date IS NOT NULL AND p.company_id IN (SELECT company_id FROM company)
  AND p.posted_ts >= CAST(date_trunc('month', p.doc_date) AS DATE) + INTERVAL 2 MONTH
GROUP BY 1, 2, 3
UNION ALL
SELECT 'sale', s.company_id, CAST(date_trunc('month', s.doc_date) AS DATE),
       count(*), CAST(sum(s.amount) AS DECIMAL(28, 2))
FROM sale s
WHERE s.doc_date IS NOT NULL AND s.company_id IN (SELECT company_id FROM company)
  AND s.posted_ts >= CAST(date_trunc('month', s.doc_date) AS DATE) + INTERVAL 2 MONTH
GROUP BY 1, 2, 3
