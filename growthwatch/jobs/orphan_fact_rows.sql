-- Fact rows whose company id is missing from the company master.
SELECT 'employee' AS source, company_id, count(*) AS rows, CAST(NULL AS DECIMAL(28, 2)) AS amount
FROM employee WHERE company_id NOT IN (SELECT company_id FROM company)
GROUP BY company_id
UNION ALL
SELECT 'purchase', company_id, count(*), CAST(sum(amount) AS DECIMAL(28, 2))
FROM purchase WHERE company_id NOT IN (SELECT company_id FROM company)
GROUP BY company_id
UNION ALL
SELECT 'sale', company_id, count(*), CAST(sum(amount) AS DECIMAL(28, 2))
FROM sale WHERE company_id NOT IN (SELECT company_id FROM company)
GROUP BY company_id
