-- Companies linked through tax ids equal as text or as digit strings: the
-- digit string decides the group (equal text implies equal digits).
WITH keyed AS (
    SELECT company_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS link_key
    FROM company WHERE tax_id IS NOT NULL
),
groups AS (
    SELECT link_key, min(company_id) AS group_id, count(*) AS size
    FROM keyed GROUP BY link_key HAVING count(*) >= 2
)
SELECT k.company_id, g.group_id, g.size FROM keyed k JOIN groups g USING (link_key)
