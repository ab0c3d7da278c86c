-- Active companies with their state code reached through municipality and federal unit.
SELECT c.company_id, c.legal_name, c.tax_id, f.state_code, c.city
FROM company c
LEFT JOIN municipality m ON m.municipality_id = c.municipality_id
LEFT JOIN federal_unit f ON f.state_id = m.state_id
WHERE c.status = 'A'
