-- Rows occurring two or more times with every column equal.
SELECT company, bol, mode, charge, date_generated, week_num, cleaned_carrier, total_weight, loaded_at, count(*) AS copies
FROM shipments GROUP BY ALL HAVING count(*) >= 2
