-- Snapshot rows a November 2026 purchases load appends: measured rows whose
-- tax id is in the registry as exact text, stamped with the run time.
WITH measured AS (
    SELECT p.company_id,
           CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
           CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
    FROM purchase p
    WHERE p.doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    GROUP BY 1, 2
)
SELECT 'purchases' AS metric, c.tax_id, m.company_id, m.period, m.value,
       TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, '2026-11' AS run_id
FROM measured m
JOIN company c ON c.company_id = m.company_id
WHERE c.tax_id IN (SELECT tax_id FROM registry)
