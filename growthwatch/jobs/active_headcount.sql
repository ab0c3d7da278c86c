-- Active employees per known company (no leave code 8 for the same company and employee).
WITH separated AS (
    SELECT DISTINCT company_id, employee_id FROM employee_leave WHERE leave_code = 8
)
SELECT e.company_id, c.name, c.tax_id, count(*) AS value
FROM employee e
JOIN company c ON c.company_id = e.company_id
WHERE NOT EXISTS (SELECT 1 FROM separated s
                  WHERE s.company_id = e.company_id AND s.employee_id = e.employee_id)
GROUP BY e.company_id, c.name, c.tax_id
