-- Final monthly purchase totals and entry counts per known company, all dated entries.
SELECT company_id, CAST(date_trunc('month', doc_date) AS DATE) AS period,
       CAST(sum(amount) AS DECIMAL(18, 2)) AS value, count(*) AS entries
FROM purchase
WHERE doc_date IS NOT NULL AND company_id IN (SELECT company_id FROM company)
GROUP BY 1, 2
