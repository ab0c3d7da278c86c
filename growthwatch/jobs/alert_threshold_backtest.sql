-- Purchase alerts per month 2024-02 .. 2026-11 and threshold, each month
-- checked at the first day of the next month against the last snapshot before it.
WITH months AS (
    SELECT CAST(m AS DATE) AS period
    FROM range(DATE '2024-02-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m)
),
thresholds AS (
    SELECT CAST(t AS DECIMAL(4, 2)) AS threshold FROM (VALUES (0.10), (0.20), (0.30), (0.50)) v(t)
),
measured AS (
    SELECT p.company_id, CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
           CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
    FROM purchase p
    WHERE p.doc_date BETWEEN DATE '2024-02-01' AND DATE '2026-11-30'
    GROUP BY 1, 2
),
baseline AS (
    SELECT m.company_id, m.period, m.value,
           (SELECT s.value FROM snapshot s
            WHERE s.metric = 'purchases' AND s.tax_id = c.tax_id
              AND s.snapshot_ts < CAST(m.period + INTERVAL 1 MONTH AS TIMESTAMP)
            ORDER BY s.snapshot_ts DESC, s.snapshot_id DESC LIMIT 1) AS prev_value,
           EXISTS (SELECT 1 FROM snapshot s
                   WHERE s.metric = 'purchases' AND s.tax_id = c.tax_id
                     AND s.snapshot_ts < CAST(m.period + INTERVAL 1 MONTH AS TIMESTAMP)) AS has_history
    FROM measured m
    JOIN company c ON c.company_id = m.company_id
)
SELECT mo.period, t.threshold,
       count(b.company_id) FILTER (
           WHERE b.has_history AND b.value IS NOT NULL AND b.prev_value IS NOT NULL
             AND (b.prev_value = 0
                  OR (b.prev_value > 0 AND b.value - b.prev_value >= t.threshold * b.prev_value)
                  OR (b.prev_value < 0 AND b.value - b.prev_value <= t.threshold * b.prev_value))) AS alerts
FROM months mo
CROSS JOIN thresholds t
LEFT JOIN baseline b ON b.period = mo.period
GROUP BY mo.period, t.threshold
