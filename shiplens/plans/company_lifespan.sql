-- First and last shipment time per company.
SELECT company, min(date_generated) AS first_date, max(date_generated) AS last_date
FROM shipments WHERE company IS NOT NULL GROUP BY company
