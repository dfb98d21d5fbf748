-- Company spellings equal up to case and white space.
WITH c AS (
  SELECT company, lower(regexp_replace(trim(company), '\s+', ' ', 'g')) AS name_key, count(*) AS n
  FROM shipments WHERE company IS NOT NULL GROUP BY company
)
SELECT name_key, list_sort(list(company)) AS variants, CAST(count(*) AS INTEGER) AS variant_count, sum(n) AS row_count
FROM c GROUP BY name_key HAVING count(*) >= 2
