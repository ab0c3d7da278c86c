-- Growth over the last snapshot as percent text with two decimals.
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
           row_number() OVER (PARTITION BY tax_id ORDER BY snapshot_ts DESC, snapshot_id DESC) AS last_rank
    FROM snapshot
    WHERE metric = 'purchases' AND snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
),
grown AS (
    SELECT m.company_id, m.period,
           CASE WHEN m.value IS NULL OR r.value IS NULL THEN NULL
                WHEN r.value = 0 THEN 1.0
                ELSE CAST(m.value - r.value AS DOUBLE) / CAST(r.value AS DOUBLE) END AS growth_prev
    FROM measured m
    JOIN company c ON c.company_id = m.company_id
    JOIN ranked r ON r.tax_id = c.tax_id AND r.last_rank = 1
)
SELECT company_id, period, growth_prev, printf('%.2f', growth_prev * 100) || '%' AS pct
FROM grown
WHERE growth_prev IS NOT NULL
