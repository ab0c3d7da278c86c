-- November 2026 purchases that reach 20% growth over the first stored snapshot.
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
           row_number() OVER (PARTITION BY tax_id ORDER BY snapshot_ts, snapshot_id) AS first_rank
    FROM snapshot
    WHERE metric = 'purchases' AND snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
),
base AS (SELECT tax_id, value AS first_value FROM ranked WHERE first_rank = 1)
SELECT m.company_id, m.period, c.tax_id, m.value, b.first_value,
       CASE WHEN b.first_value = 0 THEN 1.0
            ELSE CAST(m.value - b.first_value AS DOUBLE) / CAST(b.first_value AS DOUBLE) END AS growth_first,
       'vs_first' AS rule
FROM measured m
JOIN company c ON c.company_id = m.company_id
JOIN base b ON b.tax_id = c.tax_id
WHERE m.value IS NOT NULL AND b.first_value IS NOT NULL
  AND (b.first_value = 0
       OR (b.first_value > 0 AND m.value - b.first_value >= 0.20 * b.first_value)
       OR (b.first_value < 0 AND m.value - b.first_value <= 0.20 * b.first_value))
