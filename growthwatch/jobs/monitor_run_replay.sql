-- The purchases rows of run 2026-11 after any number of replays: exactly the
-- rows of one clean load.
WITH measured AS (
    SELECT p.company_id,
           CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
           CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
    FROM purchase p
    WHERE p.doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    GROUP BY 1, 2
)
SELECT c.tax_id, m.company_id, m.period, m.value, '2026-11' AS run_id
FROM measured m
JOIN company c ON c.company_id = m.company_id
WHERE c.tax_id IN (SELECT tax_id FROM registry)
