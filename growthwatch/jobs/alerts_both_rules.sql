-- Headcount alerts of both rules (last and first snapshot) in one list.
WITH separated AS (
    SELECT DISTINCT company_id, employee_id FROM employee_leave WHERE leave_code = 8
),
headcount AS (
    SELECT e.company_id, CAST(count(*) AS DECIMAL(18, 2)) AS value
    FROM employee e
    WHERE NOT EXISTS (SELECT 1 FROM separated s
                      WHERE s.company_id = e.company_id AND s.employee_id = e.employee_id)
    GROUP BY e.company_id
),
ranked AS (
    SELECT tax_id, value,
           row_number() OVER (PARTITION BY tax_id ORDER BY snapshot_ts, snapshot_id) AS first_rank,
           row_number() OVER (PARTITION BY tax_id ORDER BY snapshot_ts DESC, snapshot_id DESC) AS last_rank
    FROM snapshot
    WHERE metric = 'headcount' AND snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
),
bases AS (
    SELECT tax_id, 'vs_first' AS rule, value AS base_value FROM ranked WHERE first_rank = 1
    UNION ALL
    SELECT tax_id, 'vs_last' AS rule, value AS base_value FROM ranked WHERE last_rank = 1
)
SELECT h.company_id, b.rule, c.tax_id, h.value, b.base_value,
       CASE WHEN b.base_value = 0 THEN 1.0
            ELSE CAST(h.value - b.base_value AS DOUBLE) / CAST(b.base_value AS DOUBLE) END AS growth
FROM headcount h
JOIN company c ON c.company_id = h.company_id
JOIN bases b ON b.tax_id = c.tax_id
WHERE b.base_value IS NOT NULL
  AND (b.base_value = 0
       OR (b.base_value > 0 AND h.value - b.base_value >= 0.20 * b.base_value)
       OR (b.base_value < 0 AND h.value - b.base_value <= 0.20 * b.base_value))
