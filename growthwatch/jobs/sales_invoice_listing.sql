-- Company 1's sale lines of 2025 with the company name.
SELECT s.doc_date, c.name, s.company_id, s.invoice_id, s.amount
FROM sale s
JOIN company c ON c.company_id = s.company_id
WHERE s.company_id = 1 AND s.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
