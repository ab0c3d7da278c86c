-- Registry tax ids no active company carries; whether an inactive one does.
SELECT r.tax_id, r.name,
       EXISTS (SELECT 1 FROM company c WHERE c.tax_id = r.tax_id AND c.status <> 'A') AS known_inactive
FROM registry r
WHERE NOT EXISTS (SELECT 1 FROM company c WHERE c.tax_id = r.tax_id AND c.status = 'A')
