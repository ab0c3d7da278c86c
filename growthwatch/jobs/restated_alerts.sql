-- Companies and months 2024-02 .. 2026-11 whose purchases reach 20% over the last snapshot
-- either only with, or only without, the documents posted after the month's run.
WITH sums AS (
    SELECT company_id, CAST(date_trunc('month', doc_date) AS DATE) AS period,
           CAST(sum(amount) FILTER (posted_ts < CAST(date_trunc('month', doc_date) + INTERVAL 1 MONTH AS TIMESTAMP)) AS DECIMAL(18, 2)) AS value_then,
           CAST(sum(amount) AS DECIMAL(18, 2)) AS value_now
    FROM purchase WHERE doc_date BETWEEN DATE '2024-02-01' AND DATE '2026-11-30'
    GROUP BY 1, 2
),
judged AS (
    SELECT s.company_id, s.period, c.tax_id,
           (SELECT h.value FROM snapshot h
            WHERE h.metric = 'purchases' AND h.tax_id = c.tax_id AND h.snapshot_ts < CAST(s.period + INTERVAL 1 MONTH AS TIMESTAMP)
            ORDER BY h.snapshot_ts DESC, h.snapshot_id DESC LIMIT 1) AS base,
           s.value_then, s.value_now
    FROM sums s JOIN company c ON c.company_id = s.company_id
)
SELECT *, CASE WHEN (value_now IS NOT NULL AND base IS NOT NULL AND (base = 0 OR (base > 0 AND value_now - base >= 0.20 * base) OR (base < 0 AND value_now - base <= 0.20 * base))) THEN 'missed' ELSE 'withdrawn' END AS change
FROM judged
WHERE (value_then IS NOT NULL AND base IS NOT NULL AND (base = 0 OR (base > 0 AND value_then - base >= 0.20 * base) OR (base < 0 AND value_then - base <= 0.20 * base))) <> (value_now IS NOT NULL AND base IS NOT NULL AND (base = 0 OR (base > 0 AND value_now - base >= 0.20 * base) OR (base < 0 AND value_now - base <= 0.20 * base)))
