-- Sales per known company and calendar month, 2024-01-01 .. 2026-12-31.
SELECT CAST(year(s.doc_date) AS INTEGER) AS year, CAST(month(s.doc_date) AS INTEGER) AS month,
       s.company_id, c.tax_id, c.name,
       CAST(sum(s.amount) AS DECIMAL(18, 2)) AS value
FROM sale s
JOIN company c ON c.company_id = s.company_id
WHERE s.doc_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
GROUP BY 1, 2, 3, 4, 5
