-- Purchases per known company and calendar month, 2024-01-01 .. 2026-12-31.
SELECT CAST(year(p.doc_date) AS INTEGER) AS year, CAST(month(p.doc_date) AS INTEGER) AS month,
       p.company_id, c.city, c.tax_id, c.name,
       CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
FROM purchase p
JOIN company c ON c.company_id = p.company_id
WHERE p.doc_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
GROUP BY 1, 2, 3, 4, 5, 6
