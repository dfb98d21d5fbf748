-- Final name of every directory, alias and canonical name under the ordered alias rules.
WITH RECURSIVE walk(alias, cur, last_seq) AS (
  SELECT alias, canonical, seq FROM company_aliases
  UNION ALL
  SELECT w.alias, r.canonical, r.seq FROM walk w JOIN company_aliases r ON r.alias = w.cur AND r.seq > w.last_seq
), final AS (SELECT alias, arg_max(cur, last_seq) AS final_name FROM walk GROUP BY alias),
names AS (
  SELECT company AS name FROM rep_assignments WHERE company IS NOT NULL
  UNION SELECT alias FROM company_aliases UNION SELECT canonical FROM company_aliases
)
SELECT n.name, coalesce(f.final_name, n.name) AS final_name, coalesce(f.final_name, n.name) <> n.name AS changed
FROM names n LEFT JOIN final f ON f.alias = n.name
