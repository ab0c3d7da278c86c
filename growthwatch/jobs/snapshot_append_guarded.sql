-- Every November 2026 purchases row with the registry guard's decision.
WITH measured AS (
    SELECT p.company_id,
           CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
           CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
    FROM purchase p
    WHERE p.doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    GROUP BY 1, 2
)
SELECT m.company_id, m.period, c.tax_id, m.value,
       c.tax_id IS NOT NULL AND c.tax_id IN (SELECT tax_id FROM registry) AS accepted,
       CASE WHEN c.tax_id IS NULL THEN 'null_tax_id'
            WHEN c.tax_id IN (SELECT tax_id FROM registry) THEN NULL
            ELSE 'not_in_registry' END AS reason
FROM measured m
JOIN company c ON c.company_id = m.company_id
