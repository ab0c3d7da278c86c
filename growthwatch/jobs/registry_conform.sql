-- The active-company extract in registry shape.
SELECT c.company_id, c.tax_id, c.legal_name AS name, f.state_code, c.city, '' AS phone
FROM company c
LEFT JOIN municipality m ON m.municipality_id = c.municipality_id
LEFT JOIN federal_unit f ON f.state_id = m.state_id
WHERE c.status = 'A'
