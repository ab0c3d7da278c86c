-- Audit row per company and month of November 2026 purchases: current,
-- first and previous stored values, both growths and the status.
WITH measured AS (
    SELECT p.company_id,
           CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
           CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
    FROM purchase p
    WHERE p.doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    GROUP BY 1, 2
),
ranked AS (
    SELECT tax_id, value,
           row_number() OVER (PARTITION BY tax_id ORDER BY snapshot_ts, snapshot_id) AS first_rank,
           row_number() OVER (PARTITION BY tax_id ORDER BY snapshot_ts DESC, snapshot_id DESC) AS last_rank
    FROM snapshot
    WHERE metric = 'purchases' AND snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
),
base AS (
    SELECT tax_id,
           max(CASE WHEN first_rank = 1 THEN value END) AS first_value,
           max(CASE WHEN last_rank = 1 THEN value END) AS prev_value
    FROM ranked
    GROUP BY tax_id
)
SELECT m.company_id, m.period, c.tax_id, m.value, b.first_value, b.prev_value,
       CASE WHEN m.value IS NULL OR b.first_value IS NULL THEN NULL
            WHEN b.first_value = 0 THEN 1.0
            ELSE CAST(m.value - b.first_value AS DOUBLE) / CAST(b.first_value AS DOUBLE) END AS growth_first,
       CASE WHEN m.value IS NULL OR b.prev_value IS NULL THEN NULL
            WHEN b.prev_value = 0 THEN 1.0
            ELSE CAST(m.value - b.prev_value AS DOUBLE) / CAST(b.prev_value AS DOUBLE) END AS growth_prev,
       CASE WHEN b.tax_id IS NULL THEN 'no_history'
            WHEN m.value IS NULL OR b.prev_value IS NULL THEN 'ok'
            WHEN b.prev_value = 0 THEN 'alert'
            WHEN b.prev_value > 0 AND m.value - b.prev_value >= 0.20 * b.prev_value THEN 'alert'
            WHEN b.prev_value < 0 AND m.value - b.prev_value <= 0.20 * b.prev_value THEN 'alert'
            ELSE 'ok' END AS status
FROM measured m
JOIN company c ON c.company_id = m.company_id
LEFT JOIN base b ON b.tax_id = c.tax_id
