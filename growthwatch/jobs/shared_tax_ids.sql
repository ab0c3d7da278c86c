-- Tax ids held by two or more company rows.
SELECT tax_id, count(*) AS companies, list_sort(list(company_id)) AS company_ids,
       count(*) FILTER (WHERE status = 'A') AS active
FROM company
WHERE tax_id IS NOT NULL
GROUP BY tax_id
HAVING count(*) >= 2
