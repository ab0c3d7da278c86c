-- Every company and month 2024-02 .. 2026-11 whose purchases reached 20% over
-- the last purchases snapshot stamped before the first day of the next month.
WITH measured AS (
    SELECT p.company_id, CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
           CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
    FROM purchase p
    WHERE p.doc_date BETWEEN DATE '2024-02-01' AND DATE '2026-11-30'
    GROUP BY 1, 2
),
baseline AS (
    SELECT m.company_id, c.tax_id, m.period, m.value,
           (SELECT s.value FROM snapshot s
            WHERE s.metric = 'purchases' AND s.tax_id = c.tax_id
              AND s.snapshot_ts < CAST(m.period + INTERVAL 1 MONTH AS TIMESTAMP)
            ORDER BY s.snapshot_ts DESC, s.snapshot_id DESC LIMIT 1) AS prev_value
    FROM measured m
    JOIN company c ON c.company_id = m.company_id
)
SELECT company_id, tax_id, period, value, prev_value,
       CASE WHEN prev_value = 0 THEN 1.0
            ELSE CAST(value - prev_value AS DOUBLE) / CAST(prev_value AS DOUBLE) END AS growth_prev
FROM baseline
WHERE value IS NOT NULL AND prev_value IS NOT NULL
  AND (prev_value = 0
       OR (prev_value > 0 AND value - prev_value >= 0.20 * prev_value)
       OR (prev_value < 0 AND value - prev_value <= 0.20 * prev_value))
