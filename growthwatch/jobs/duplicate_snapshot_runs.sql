-- (metric, tax id, stamp month) written two or more times.
SELECT metric, tax_id, CAST(date_trunc('month', snapshot_ts) AS DATE) AS month,
       count(*) AS writes, count(DISTINCT value) AS distinct_values,
       min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
FROM snapshot
GROUP BY 1, 2, 3
HAVING count(*) >= 2
