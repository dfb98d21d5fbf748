-- Rows per company and supplied week number.
SELECT company, week_num, count(*) AS row_count
FROM shipments WHERE company IS NOT NULL AND week_num IS NOT NULL GROUP BY ALL
