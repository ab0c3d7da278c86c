-- One extract row per tax id: the last by (city, short name, company id), NULLs first.
WITH conformed AS (
    SELECT c.company_id, c.tax_id, c.legal_name AS name, f.state_code, c.city, '' AS phone,
           row_number() OVER (PARTITION BY c.tax_id
                              ORDER BY c.city DESC NULLS LAST, c.name DESC NULLS LAST,
                                       c.company_id DESC) AS pick
    FROM company c
    LEFT JOIN municipality m ON m.municipality_id = c.municipality_id
    LEFT JOIN federal_unit f ON f.state_id = m.state_id
    WHERE c.status = 'A' AND c.tax_id IS NOT NULL
)
SELECT tax_id, company_id, name, state_code, city, phone FROM conformed WHERE pick = 1
