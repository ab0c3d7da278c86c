-- Month-over-month purchases growth per known company over the whole span.
WITH totals AS (
    SELECT p.company_id, CAST(date_trunc('month', p.doc_date) AS DATE) AS period,
           CAST(sum(p.amount) AS DECIMAL(18, 2)) AS value
    FROM purchase p
    WHERE p.doc_date IS NOT NULL AND p.company_id IN (SELECT company_id FROM company)
    GROUP BY 1, 2
)
SELECT t.company_id, t.period, t.value, prior.value AS prev_value,
       CASE WHEN t.value IS NULL OR prior.value IS NULL THEN NULL
            WHEN prior.value = 0 THEN 1.0
            ELSE CAST(t.value - prior.value AS DOUBLE) / CAST(prior.value AS DOUBLE) END AS growth
FROM totals t
LEFT JOIN totals prior
       ON prior.company_id = t.company_id AND prior.period = CAST(t.period - INTERVAL 1 MONTH AS DATE)
