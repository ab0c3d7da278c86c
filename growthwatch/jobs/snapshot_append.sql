-- Headcount rows appended without a registry check: every measured company
-- with a tax id, stamped with the run time.
WITH separated AS (
    SELECT DISTINCT company_id, employee_id FROM employee_leave WHERE leave_code = 8
),
measured AS (
    SELECT e.company_id, CAST(NULL AS DATE) AS period, CAST(count(*) AS DECIMAL(18, 2)) AS value
    FROM employee e
    WHERE NOT EXISTS (SELECT 1 FROM separated s
                      WHERE s.company_id = e.company_id AND s.employee_id = e.employee_id)
    GROUP BY e.company_id
)
SELECT 'headcount' AS metric, c.tax_id, m.company_id, m.value,
       TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, '2026-11' AS run_id
FROM measured m
JOIN company c ON c.company_id = m.company_id
WHERE c.tax_id IS NOT NULL
