-- Longest run of consecutive months with 20%+ month-over-month purchases growth.
WITH totals AS (
    SELECT p.company_id, CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
           CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
    FROM purchase p
    WHERE p.doc_date IS NOT NULL AND p.company_id IN (SELECT company_id FROM company)
    GROUP BY 1, 2
),
qualifying AS (
    SELECT t.company_id, t.period,
           year(t.period) * 12 + month(t.period) AS month_index
    FROM totals t
    JOIN totals prior
      ON prior.company_id = t.company_id AND prior.period = CAST(t.period - INTERVAL 1 MONTH AS DATE)
    WHERE t.value IS NOT NULL AND prior.value IS NOT NULL
      AND (prior.value = 0
           OR (prior.value > 0 AND t.value - prior.value >= 0.20 * prior.value)
           OR (prior.value < 0 AND t.value - prior.value <= 0.20 * prior.value))
),
runs AS (
    SELECT company_id, count(*) AS length, max(period) AS ends
    FROM (SELECT *, month_index - row_number() OVER (PARTITION BY company_id ORDER BY period) AS island
          FROM qualifying)
    GROUP BY company_id, island
)
SELECT company_id, CAST(length AS INTEGER) AS longest, ends
FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY length DESC, ends DESC) AS pick FROM runs)
WHERE pick = 1
