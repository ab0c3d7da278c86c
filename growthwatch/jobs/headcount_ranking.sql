-- Companies ranked by active headcount; ties share a rank.
WITH separated AS (
    SELECT DISTINCT company_id, employee_id FROM employee_leave WHERE leave_code = 8
),
counts AS (
    SELECT e.company_id, count(*) AS value
    FROM employee e
    JOIN company c ON c.company_id = e.company_id
    WHERE NOT EXISTS (SELECT 1 FROM separated s
                      WHERE s.company_id = e.company_id AND s.employee_id = e.employee_id)
    GROUP BY e.company_id
)
SELECT company_id, value, rank() OVER (ORDER BY value DESC) AS rank
FROM counts
