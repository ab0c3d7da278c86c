-- Active headcount per company that grew 20% or more over the last stored
-- headcount snapshot.
WITH separated AS (
    SELECT DISTINCT company_id, employee_id FROM employee_leave WHERE leave_code = 8
),
measured AS (
    SELECT e.company_id, CAST(NULL AS DATE) AS period, CAST(count(*) AS DECIMAL(18, 2)) AS value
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
base AS (
    SELECT tax_id,
           max(CASE WHEN first_rank = 1 THEN value END) AS first_value,
           max(CASE WHEN last_rank = 1 THEN value END) AS prev_value
    FROM ranked
    GROUP BY tax_id
)
SELECT m.company_id, c.tax_id, c.name, m.value, b.prev_value,
       CASE WHEN m.value IS NULL OR b.prev_value IS NULL THEN NULL
            WHEN b.prev_value = 0 THEN 1.0
            ELSE CAST(m.value - b.prev_value AS DOUBLE) / CAST(b.prev_value AS DOUBLE) END AS growth_prev
FROM measured m
JOIN company c ON c.company_id = m.company_id
JOIN base b ON b.tax_id = c.tax_id
WHERE m.value IS NOT NULL AND b.prev_value IS NOT NULL
  AND (b.prev_value = 0
       OR (b.prev_value > 0 AND m.value - b.prev_value >= 0.20 * b.prev_value)
       OR (b.prev_value < 0 AND m.value - b.prev_value <= 0.20 * b.prev_value))
