-- The ten highest November 2026 purchases growths over a non-zero last snapshot.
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
grown AS (
    SELECT m.company_id, m.value,
           CAST(m.value - r.value AS DOUBLE) / CAST(r.value AS DOUBLE) AS growth_prev
    FROM measured m
    JOIN company c ON c.company_id = m.company_id
    JOIN ranked r ON r.tax_id = c.tax_id AND r.last_rank = 1
    WHERE m.value IS NOT NULL AND r.value IS NOT NULL AND r.value <> 0
)
SELECT CAST(row_number() OVER (ORDER BY growth_prev DESC, company_id) AS INTEGER) AS rank,
       company_id, growth_prev, value
FROM grown
QUALIFY rank <= 10
