-- One sales rep per company: the first cleaned directory row wins.
WITH RECURSIVE fx AS (
  SELECT row_number() OVER (ORDER BY seq) AS k, find_text, replace_text FROM rep_name_fixes
), fixing(source, row_no, sales_rep, company, k) AS (
  SELECT source, row_no, sales_rep, company, 0 FROM rep_assignments
  UNION ALL
  SELECT f.source, f.row_no, replace(f.sales_rep, fx.find_text, fx.replace_text), f.company, f.k + 1
  FROM fixing f JOIN fx ON fx.k = f.k + 1
), walk(alias, cur, last_seq) AS (
  SELECT alias, canonical, seq FROM company_aliases
  UNION ALL
  SELECT w.alias, r.canonical, r.seq FROM walk w JOIN company_aliases r ON r.alias = w.cur AND r.seq > w.last_seq
), final AS (SELECT alias, arg_max(cur, last_seq) AS final_name FROM walk GROUP BY alias),
clean AS (
  SELECT d.source, d.row_no, d.sales_rep, coalesce(a.final_name, d.company) AS company,
         (d.source = 'manual') AS is_manual
  FROM fixing d LEFT JOIN final a ON d.company = a.alias
  WHERE d.k = (SELECT count(*) FROM fx)
), assigned AS (
  SELECT company, coalesce(arg_min_null(sales_rep, (is_manual, source, row_no)), 'Unassigned') AS sales_rep
  FROM clean WHERE company IS NOT NULL GROUP BY company
)
SELECT company, sales_rep FROM assigned
