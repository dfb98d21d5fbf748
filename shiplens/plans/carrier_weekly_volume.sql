-- Shipments, charge and weight per carrier and ISO week.
SELECT cleaned_carrier, CAST(isoyear(CAST(date_generated AS DATE)) AS INTEGER) AS iso_year,
       CAST(week(CAST(date_generated AS DATE)) AS INTEGER) AS iso_week,
       count(bol) AS shipment_count, coalesce(sum(charge), 0.0) AS total_charge, coalesce(sum(total_weight), 0.0) AS total_weight
FROM shipments WHERE cleaned_carrier IS NOT NULL AND date_generated IS NOT NULL GROUP BY ALL
