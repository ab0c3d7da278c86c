-- Purchases per company in February 2026, as read back from their export.
SELECT year(p.doc_date)::INT AS year, month(p.doc_date)::INT AS month, c.company_id, c.city, c.tax_id, c.name,
       CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
FROM purchase p
JOIN company c ON c.company_id = p.company_id
WHERE p.doc_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
GROUP BY ALL
