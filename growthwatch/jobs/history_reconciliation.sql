-- Every stored purchases and sales snapshot before the November 2026 run, beside the
-- documents of the month it stands for: as known when it was written, and as known now.
WITH stored AS (
    SELECT snapshot_id, metric, tax_id, value, snapshot_ts,
           CAST(date_trunc('month', snapshot_ts) - INTERVAL 1 MONTH AS DATE) AS period
    FROM snapshot WHERE metric IN ('purchases', 'sales') AND snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
),
documents AS (
    SELECT 'purchases' AS metric, company_id, doc_date, posted_ts, amount FROM purchase
    UNION ALL SELECT 'sales', company_id, doc_date, posted_ts, amount FROM sale
),
summed AS (
    SELECT s.snapshot_id, s.metric, c.company_id, s.tax_id, s.period, s.value,
           CAST(sum(d.amount) FILTER (d.posted_ts < s.snapshot_ts) AS DECIMAL(18, 2)) AS total_then,
           CAST(sum(d.amount) AS DECIMAL(18, 2)) AS total_now
    FROM stored s
    LEFT JOIN company c ON c.tax_id = s.tax_id
    LEFT JOIN documents d ON d.metric = s.metric AND d.company_id = c.company_id
         AND CAST(date_trunc('month', d.doc_date) AS DATE) = s.period
    GROUP BY ALL
)
SELECT *, CASE WHEN company_id IS NULL THEN 'no_company'
               WHEN total_now IS NULL THEN 'no_documents'
               WHEN value = total_now OR value = total_then THEN 'agrees'
               ELSE 'differs' END AS verdict
FROM summed
