-- The purchases history as the run of 2026-12-01 sees it, rows as stored.
SELECT snapshot_id, tax_id, value, snapshot_ts
FROM snapshot
WHERE metric = 'purchases' AND snapshot_ts < TIMESTAMP '2026-12-01 00:00:00'
