-- Months missing inside each (metric, tax id) history stamped before 2026-12-01.
WITH months AS (
    SELECT DISTINCT metric, tax_id, CAST(date_trunc('month', snapshot_ts) AS DATE) AS month
    FROM snapshot
    WHERE snapshot_ts < TIMESTAMP '2026-12-01 00:00:00' AND tax_id IS NOT NULL
),
paired AS (
    SELECT metric, tax_id, month,
           lag(month) OVER (PARTITION BY metric, tax_id ORDER BY month) AS prev_month
    FROM months
)
SELECT metric, tax_id,
       CAST(prev_month + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(month - INTERVAL 1 MONTH AS DATE) AS gap_end,
       CAST(date_diff('month', prev_month, month) - 1 AS INTEGER) AS missing_months
FROM paired
WHERE prev_month IS NOT NULL AND date_diff('month', prev_month, month) > 1
