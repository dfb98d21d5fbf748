-- Connected components of the alias graph, labelled by their smallest name.
WITH RECURSIVE edges AS (
  SELECT alias AS a, canonical AS b FROM company_aliases UNION SELECT canonical, alias FROM company_aliases
), reach(name, other) AS (
  SELECT a, a FROM edges
  UNION
  SELECT r.name, e.b FROM reach r JOIN edges e ON e.a = r.other
), comp AS (SELECT name, min(other) AS cluster FROM reach GROUP BY name)
SELECT name, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM comp
