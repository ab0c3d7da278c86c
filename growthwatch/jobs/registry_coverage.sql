-- Per metric of the November 2026 run: measured companies, registered ones, those without tax id.
WITH separated AS (
    SELECT DISTINCT company_id, employee_id FROM employee_leave WHERE leave_code = 8
),
measured AS (
    SELECT DISTINCT 'headcount' AS metric, e.company_id FROM employee e
    WHERE NOT EXISTS (SELECT 1 FROM separated s
                      WHERE s.company_id = e.company_id AND s.employee_id = e.employee_id)
    UNION ALL
    SELECT DISTINCT 'purchases', company_id FROM purchase
    WHERE doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    UNION ALL
    SELECT DISTINCT 'sales', company_id FROM sale
    WHERE doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
)
SELECT m.metric, count(*) AS measured,
       count(*) FILTER (WHERE c.tax_id IN (SELECT tax_id FROM registry)) AS registered,
       count(*) FILTER (WHERE c.tax_id IS NULL) AS null_tax
FROM measured m
JOIN company c ON c.company_id = m.company_id
GROUP BY m.metric
