-- Earliest stored row per metric and tax id before 2026-12-01.
SELECT metric, tax_id, snapshot_id, value, snapshot_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY metric, tax_id
                                 ORDER BY snapshot_ts, snapshot_id) AS rank
    FROM snapshot
    WHERE snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
)
WHERE rank = 1
