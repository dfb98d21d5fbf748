-- Every shipment row with its company's first and last shipment time.
SELECT s.*, l.first_date, l.last_date
FROM shipments s
LEFT JOIN (SELECT company, min(date_generated) AS first_date, max(date_generated) AS last_date
           FROM shipments WHERE company IS NOT NULL GROUP BY company) l ON s.company = l.company
