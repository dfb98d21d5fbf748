-- Shipments and charge per company and calendar day.
SELECT company, CAST(date_generated AS DATE) AS day, count(bol) AS shipment_count,
       coalesce(sum(charge), 0.0) AS total_charge
FROM shipments WHERE company IS NOT NULL AND date_generated IS NOT NULL GROUP BY ALL
