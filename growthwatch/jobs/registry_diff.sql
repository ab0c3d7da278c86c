-- Per deduplicated tax id: insert, update (with the differing columns) or same.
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
),
compared AS (
    SELECT d.tax_id, r.tax_id IS NOT NULL AS known,
           list_filter([
               CASE WHEN d.name IS DISTINCT FROM r.name THEN 'name' END,
               CASE WHEN d.state_code IS DISTINCT FROM r.state_code THEN 'state_code' END,
               CASE WHEN d.city IS DISTINCT FROM r.city THEN 'city' END,
               CASE WHEN d.phone IS DISTINCT FROM r.phone THEN 'phone' END
           ], lambda x: x IS NOT NULL) AS differing
    FROM deduped d
    LEFT JOIN registry r ON r.tax_id = d.tax_id
)
SELECT tax_id,
       CASE WHEN NOT known THEN 'insert' WHEN len(differing) > 0 THEN 'update' ELSE 'same' END AS change,
       CASE WHEN known THEN differing ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM compared
