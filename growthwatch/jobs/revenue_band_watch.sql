-- Sales of the twelve months up to each month of 2025-01 .. 2026-11, and how many yearly limits they exceed.
WITH months AS (
    SELECT CAST(m AS DATE) AS period FROM generate_series(TIMESTAMP '2024-12-01', TIMESTAMP '2026-11-01', INTERVAL 1 MONTH) g(m)
),
years AS (
    SELECT s.company_id, m.period, CAST(sum(s.amount) AS DECIMAL(18, 2)) AS year_sales
    FROM months m JOIN sale s ON s.doc_date >= m.period - INTERVAL 11 MONTH AND s.doc_date < m.period + INTERVAL 1 MONTH
    WHERE s.amount IS NOT NULL
    GROUP BY 1, 2
),
banded AS (
    SELECT *, CAST((year_sales > 81000) AS INT) + CAST((year_sales > 360000) AS INT) + CAST((year_sales > 4800000) AS INT) AS band
    FROM years
)
SELECT b.company_id, b.period, c.tax_id, b.year_sales, b.band, p.band AS prev_band
FROM banded b
JOIN company c ON c.company_id = b.company_id
LEFT JOIN banded p ON p.company_id = b.company_id AND p.period = b.period - INTERVAL 1 MONTH
WHERE b.period >= DATE '2025-01-01'
