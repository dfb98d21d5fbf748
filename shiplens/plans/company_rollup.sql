-- Lifetime totals per company.
SELECT company, count(bol) AS shipment_count, coalesce(sum(charge), 0.0) AS total_charge,
       min(date_generated) AS first_date, max(date_generated) AS last_date,
       arg_min(mode, date_generated) FILTER (WHERE mode IS NOT NULL AND date_generated IS NOT NULL) AS mode,
       arg_max(week_num, date_generated) FILTER (WHERE week_num IS NOT NULL AND date_generated IS NOT NULL) AS week_num
FROM shipments WHERE company IS NOT NULL GROUP BY company
