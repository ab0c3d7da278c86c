-- The active-company extract as read back from its delimited export,
-- with empty strings and NULLs as stored.
SELECT c.legal_name, c.tax_id, f.state_code, c.city
FROM company c
LEFT JOIN municipality m ON m.municipality_id = c.municipality_id
LEFT JOIN federal_unit f ON f.state_id = m.state_id
WHERE c.status = 'A'
