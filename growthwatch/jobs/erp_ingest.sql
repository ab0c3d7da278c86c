-- Rows in, valid and set aside per input table: a row is set aside when a
-- column declared non-NULL is NULL or its declared key holds different rows.
SELECT 'company' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (t.company_id IS NULL OR t.legal_name IS NULL OR t.status IS NULL OR t.company_id IN (SELECT company_id FROM company GROUP BY company_id HAVING count(DISTINCT ROW(company_id, tax_id, legal_name, name, city, municipality_id, status)) > 1)) AS bad FROM company t)
UNION ALL
SELECT 'municipality' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (t.municipality_id IS NULL OR t.name IS NULL OR t.state_id IS NULL OR t.municipality_id IN (SELECT municipality_id FROM municipality GROUP BY municipality_id HAVING count(DISTINCT ROW(municipality_id, state_id, name)) > 1)) AS bad FROM municipality t)
UNION ALL
SELECT 'federal_unit' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (t.name IS NULL OR t.state_code IS NULL OR t.state_id IS NULL OR t.state_id IN (SELECT state_id FROM federal_unit GROUP BY state_id HAVING count(DISTINCT ROW(state_id, state_code, name)) > 1)) AS bad FROM federal_unit t)
UNION ALL
SELECT 'registry' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (t.name IS NULL OR t.phone IS NULL OR t.tax_id IS NULL OR t.tax_id IN (SELECT tax_id FROM registry GROUP BY tax_id HAVING count(DISTINCT ROW(tax_id, name, state_code, city, phone)) > 1)) AS bad FROM registry t)
UNION ALL
SELECT 'employee' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (t.admission_date IS NULL OR t.company_id IS NULL OR t.employee_id IS NULL OR (t.company_id, t.employee_id) IN (SELECT company_id, employee_id FROM employee GROUP BY company_id, employee_id HAVING count(DISTINCT ROW(company_id, employee_id, admission_date)) > 1)) AS bad FROM employee t)
UNION ALL
SELECT 'employee_leave' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (t.company_id IS NULL OR t.employee_id IS NULL OR t.leave_code IS NULL OR t.start_date IS NULL) AS bad FROM employee_leave t)
UNION ALL
SELECT 'purchase' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (t.company_id IS NULL OR t.entry_id IS NULL OR t.posted_ts IS NULL OR t.entry_id IN (SELECT entry_id FROM purchase GROUP BY entry_id HAVING count(DISTINCT ROW(entry_id, company_id, doc_date, amount, posted_ts)) > 1)) AS bad FROM purchase t)
UNION ALL
SELECT 'sale' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (t.company_id IS NULL OR t.invoice_id IS NULL OR t.posted_ts IS NULL) AS bad FROM sale t)
UNION ALL
SELECT 'snapshot' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT bad) AS rows_valid, count(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT (t.metric IS NULL OR t.snapshot_id IS NULL OR t.snapshot_ts IS NULL OR t.tax_id IS NULL OR t.snapshot_id IN (SELECT snapshot_id FROM snapshot GROUP BY snapshot_id HAVING count(DISTINCT ROW(snapshot_id, metric, tax_id, value, snapshot_ts)) > 1)) AS bad FROM snapshot t)
