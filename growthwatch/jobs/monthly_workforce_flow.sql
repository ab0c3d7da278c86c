-- Admissions and separations (month of the earliest leave code 8 record of
-- an existing employee) per known company and month.
WITH admissions AS (
    SELECT company_id, CAST(date_trunc('month', admission_date) AS DATE) AS period, count(*) AS n
    FROM employee GROUP BY 1, 2
),
first_leave AS (
    SELECT l.company_id, l.employee_id, min(l.start_date) AS d
    FROM employee_leave l
    WHERE l.leave_code = 8
      AND EXISTS (SELECT 1 FROM employee e WHERE e.company_id = l.company_id AND e.employee_id = l.employee_id)
    GROUP BY 1, 2
),
separations AS (
    SELECT company_id, CAST(date_trunc('month', d) AS DATE) AS period, count(*) AS n
    FROM first_leave GROUP BY 1, 2
)
SELECT coalesce(a.company_id, s.company_id) AS company_id, coalesce(a.period, s.period) AS period,
       coalesce(a.n, 0) AS admissions, coalesce(s.n, 0) AS separations
FROM admissions a FULL OUTER JOIN separations s ON a.company_id = s.company_id AND a.period = s.period
WHERE coalesce(a.company_id, s.company_id) IN (SELECT company_id FROM company)
