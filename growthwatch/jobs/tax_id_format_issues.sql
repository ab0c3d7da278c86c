-- Companies whose tax id is not a bare digit string, with where the tax id
-- and other texts with the same digits are stored.
WITH odd AS (
    SELECT company_id, tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits
    FROM company
    WHERE tax_id IS NOT NULL AND tax_id <> regexp_replace(tax_id, '[^0-9]', '', 'g')
),
reg AS (SELECT DISTINCT tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits FROM registry WHERE tax_id IS NOT NULL),
hist AS (SELECT DISTINCT tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits FROM snapshot WHERE tax_id IS NOT NULL)
SELECT o.company_id, o.tax_id, o.digits,
       EXISTS (SELECT 1 FROM reg r WHERE r.tax_id = o.tax_id) AS registry_exact,
       EXISTS (SELECT 1 FROM reg r WHERE r.digits = o.digits AND r.tax_id <> o.tax_id) AS registry_other_form,
       EXISTS (SELECT 1 FROM hist h WHERE h.tax_id = o.tax_id) AS history_exact,
       EXISTS (SELECT 1 FROM hist h WHERE h.digits = o.digits AND h.tax_id <> o.tax_id) AS history_other_form
FROM odd o
