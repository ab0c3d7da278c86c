-- Company 1's sales per day: distinct invoices and value, 2024-01-01 .. 2026-12-31.
SELECT doc_date, count(DISTINCT invoice_id) AS invoices, CAST(sum(amount) AS DECIMAL(18, 2)) AS amount
FROM sale
WHERE company_id = 1 AND doc_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
GROUP BY doc_date
