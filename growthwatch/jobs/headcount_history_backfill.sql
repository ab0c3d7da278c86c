-- Month-end active headcount per known company with a tax id, 2024-01 .. 2026-10:
-- employees admitted before the next month whose first separation record (if
-- any) starts after the month, counted directly for every month.
WITH months AS (
    SELECT CAST(m AS DATE) AS period
    FROM range(DATE '2024-01-01', DATE '2026-11-01', INTERVAL 1 MONTH) t(m)
),
first_leave AS (
    SELECT company_id, employee_id, min(start_date) AS d
    FROM employee_leave WHERE leave_code = 8 GROUP BY 1, 2
),
counted AS (
    SELECT e.company_id, mo.period, count(*) AS value
    FROM employee e
    JOIN months mo ON e.admission_date < mo.period + INTERVAL 1 MONTH
    LEFT JOIN first_leave f ON f.company_id = e.company_id AND f.employee_id = e.employee_id
    WHERE f.d IS NULL OR f.d >= mo.period + INTERVAL 1 MONTH
    GROUP BY 1, 2
)
SELECT 'headcount' AS metric, c.company_id, c.tax_id, k.period,
       CAST(k.value AS DECIMAL(18, 2)) AS value,
       CAST(k.period + INTERVAL 1 MONTH AS TIMESTAMP) AS snapshot_ts
FROM counted k
JOIN company c ON c.company_id = k.company_id
WHERE c.tax_id IS NOT NULL
