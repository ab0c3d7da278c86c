-- Companies measured in November 2026 without any purchases history before the run.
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
SELECT DISTINCT m.company_id, c.tax_id, c.name
FROM measured m
JOIN company c ON c.company_id = m.company_id
LEFT JOIN base b ON b.tax_id = c.tax_id
WHERE b.tax_id IS NULL
