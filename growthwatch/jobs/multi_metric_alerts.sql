-- Companies alerting on two or more metrics in the November 2026 run.
WITH separated AS (
    SELECT DISTINCT company_id, employee_id FROM employee_leave WHERE leave_code = 8
),
measured AS (
    SELECT 'headcount' AS metric, e.company_id, CAST(count(*) AS DECIMAL(18, 2)) AS value
    FROM employee e
    WHERE NOT EXISTS (SELECT 1 FROM separated s
                      WHERE s.company_id = e.company_id AND s.employee_id = e.employee_id)
    GROUP BY e.company_id
    UNION ALL
    SELECT 'purchases', company_id, CAST(sum(amount) AS DECIMAL(18, 2))
    FROM purchase WHERE doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    GROUP BY company_id
    UNION ALL
    SELECT 'sales', company_id, CAST(sum(amount) AS DECIMAL(18, 2))
    FROM sale WHERE doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    GROUP BY company_id
),
ranked AS (
    SELECT metric, tax_id, value,
           row_number() OVER (PARTITION BY metric, tax_id ORDER BY snapshot_ts DESC, snapshot_id DESC) AS last_rank
    FROM snapshot
    WHERE snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
),
base AS (SELECT metric, tax_id, value AS prev_value FROM ranked WHERE last_rank = 1),
compared AS (
    SELECT m.metric, m.company_id, c.tax_id, m.value, b.prev_value,
           CASE WHEN m.value IS NULL OR b.prev_value IS NULL THEN NULL
                WHEN b.prev_value = 0 THEN 1.0
                ELSE CAST(m.value - b.prev_value AS DOUBLE) / CAST(b.prev_value AS DOUBLE) END AS growth_prev,
           CASE WHEN b.tax_id IS NULL THEN 'no_history'
                WHEN m.value IS NOT NULL AND b.prev_value IS NOT NULL
                     AND (b.prev_value = 0
                          OR (b.prev_value > 0 AND m.value - b.prev_value >= 0.20 * b.prev_value)
                          OR (b.prev_value < 0 AND m.value - b.prev_value <= 0.20 * b.prev_value)) THEN 'alert'
                ELSE 'ok' END AS status
    FROM measured m
    JOIN company c ON c.company_id = m.company_id
    LEFT JOIN base b ON b.metric = m.metric AND b.tax_id = c.tax_id
)
SELECT company_id, list_sort(list(DISTINCT metric)) AS metrics
FROM compared
WHERE status = 'alert'
GROUP BY company_id
HAVING count(DISTINCT metric) >= 2
