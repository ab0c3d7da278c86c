-- The November 2026 purchase entries and sale lines of companies whose purchases or sales alert.
WITH headcount_separated AS (
    SELECT DISTINCT company_id, employee_id FROM employee_leave WHERE leave_code = 8
),
measured AS (
    SELECT 'headcount' AS metric, e.company_id, CAST(NULL AS DATE) AS period,
           CAST(count(*) AS DECIMAL(18, 2)) AS value
    FROM employee e
    WHERE NOT EXISTS (SELECT 1 FROM headcount_separated s
                      WHERE s.company_id = e.company_id AND s.employee_id = e.employee_id)
    GROUP BY e.company_id
    UNION ALL
    SELECT 'purchases', company_id, CAST(date_trunc('month', doc_date) AS DATE),
           CAST(sum(amount) AS DECIMAL(18, 2))
    FROM purchase WHERE doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    GROUP BY 2, 3
    UNION ALL
    SELECT 'sales', company_id, CAST(date_trunc('month', doc_date) AS DATE),
           CAST(sum(amount) AS DECIMAL(18, 2))
    FROM sale WHERE doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
    GROUP BY 2, 3
),
ranked AS (
    SELECT metric, tax_id, value,
           row_number() OVER (PARTITION BY metric, tax_id ORDER BY snapshot_ts, snapshot_id) AS first_rank,
           row_number() OVER (PARTITION BY metric, tax_id ORDER BY snapshot_ts DESC, snapshot_id DESC) AS last_rank
    FROM snapshot
    WHERE snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
),
base AS (
    SELECT metric, tax_id,
           max(CASE WHEN first_rank = 1 THEN value END) AS first_value,
           max(CASE WHEN last_rank = 1 THEN value END) AS prev_value
    FROM ranked
    GROUP BY metric, tax_id
),
alerting AS (
    SELECT m.metric, m.company_id, c.name,
           CASE WHEN b.tax_id IS NULL THEN 'no_history'
                WHEN m.value IS NOT NULL AND b.prev_value IS NOT NULL AND (b.prev_value = 0
           OR (b.prev_value > 0 AND m.value - b.prev_value >= 0.20 * b.prev_value)
           OR (b.prev_value < 0 AND m.value - b.prev_value <= 0.20 * b.prev_value)) THEN 'alert'
                ELSE 'ok' END AS status
    FROM measured m
    JOIN company c ON c.company_id = m.company_id
    LEFT JOIN base b ON b.metric = m.metric AND b.tax_id = c.tax_id
),
documents AS (
    SELECT 'purchases' AS metric, company_id, doc_date, entry_id AS document_id, amount FROM purchase
    UNION ALL
    SELECT 'sales', company_id, doc_date, invoice_id, amount FROM sale
)
SELECT metric, company_id, name, doc_date, document_id, amount
FROM documents JOIN alerting USING (metric, company_id)
WHERE status = 'alert' AND doc_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
