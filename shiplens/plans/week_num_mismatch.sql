-- Rows whose supplied week differs from the ISO week of their date.
SELECT company, bol, date_generated, week_num, CAST(week(CAST(date_generated AS DATE)) AS INTEGER) AS iso_week
FROM shipments
WHERE week_num IS NOT NULL AND date_generated IS NOT NULL AND week_num <> week(CAST(date_generated AS DATE))
