-- The registry a full sync publishes: inserted and overwritten tax ids take
-- the extract's values, registry rows without a source row stay unchanged.
WITH deduped AS (
    SELECT tax_id, name, state_code, city, phone FROM (
        SELECT c.tax_id, c.legal_name AS name, f.state_code, c.city, '' AS phone,
               row_number() OVER (PARTITION BY c.tax_id
                                  ORDER BY c.city DESC NULLS LAST, c.name DESC NULLS LAST,
                                           c.company_id DESC) AS pick
        FROM company c
        LEFT JOIN municipality m ON m.municipality_id = c.municipality_id
        LEFT JOIN federal_unit f ON f.state_id = m.state_id
        WHERE c.status = 'A' AND c.tax_id IS NOT NULL
    ) WHERE pick = 1
)
SELECT tax_id, name, state_code, city, phone FROM deduped
UNION ALL
SELECT r.tax_id, r.name, r.state_code, r.city, r.phone
FROM registry r
WHERE r.tax_id NOT IN (SELECT tax_id FROM deduped)
