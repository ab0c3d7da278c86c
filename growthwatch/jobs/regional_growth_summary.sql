-- November 2026 purchases growth and alerts per state code.
WITH measured AS (
    SELECT company_id, CAST(sum(amount) AS DECIMAL(18, 2)) AS value
    FROM purchase WHERE doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    GROUP BY company_id
),
ranked AS (
    SELECT tax_id, value,
           row_number() OVER (PARTITION BY tax_id ORDER BY snapshot_ts DESC, snapshot_id DESC) AS last_rank
    FROM snapshot
    WHERE metric = 'purchases' AND snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
),
base AS (SELECT tax_id, value AS prev_value FROM ranked WHERE last_rank = 1)
SELECT f.state_code, count(DISTINCT m.company_id) AS companies,
       CAST(sum(m.value) AS DECIMAL(28, 2)) AS value,
       CAST(sum(b.prev_value) AS DECIMAL(28, 2)) AS prev,
       count(*) FILTER (WHERE b.tax_id IS NOT NULL AND m.value IS NOT NULL AND b.prev_value IS NOT NULL
                        AND (b.prev_value = 0
                             OR (b.prev_value > 0 AND m.value - b.prev_value >= 0.20 * b.prev_value)
                             OR (b.prev_value < 0 AND m.value - b.prev_value <= 0.20 * b.prev_value))) AS alerts
FROM measured m
JOIN company c ON c.company_id = m.company_id
LEFT JOIN base b ON b.tax_id = c.tax_id
LEFT JOIN municipality mu ON mu.municipality_id = c.municipality_id
LEFT JOIN federal_unit f ON f.state_id = mu.state_id
GROUP BY f.state_code
