-- Purchases and sales snapshots for the months missing inside each history before
-- December 2026: the total of the month before, for tax ids in the registry.
WITH months AS (
    SELECT DISTINCT metric, tax_id, CAST(date_trunc('month', snapshot_ts) AS DATE) AS month
    FROM snapshot WHERE metric IN ('purchases', 'sales') AND snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
),
spans AS (
    SELECT metric, tax_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM months GROUP BY metric, tax_id
),
missing AS (
    SELECT * FROM spans ANTI JOIN months USING (metric, tax_id, month)
),
totals AS (
    SELECT 'purchases' AS metric, company_id, CAST(date_trunc('month', doc_date) AS DATE) AS period, CAST(sum(amount) AS DECIMAL(18, 2)) AS value
    FROM purchase WHERE doc_date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'sales', company_id, CAST(date_trunc('month', doc_date) AS DATE), CAST(sum(amount) AS DECIMAL(18, 2))
    FROM sale WHERE doc_date IS NOT NULL GROUP BY ALL
)
SELECT t.metric, t.company_id, c.tax_id, t.period, t.value, CAST(m.month AS TIMESTAMP) AS snapshot_ts
FROM missing m
JOIN company c ON c.tax_id = m.tax_id
JOIN totals t ON t.metric = m.metric AND t.company_id = c.company_id AND t.period = m.month - INTERVAL 1 MONTH
WHERE c.tax_id IN (SELECT tax_id FROM registry)
