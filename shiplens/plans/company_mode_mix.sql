-- Shipment count, share and charge per company and normalised mode.
WITH m AS (
  SELECT company, upper(trim(mode)) AS mode_key, count(bol) AS shipment_count, coalesce(sum(charge), 0.0) AS total_charge
  FROM shipments WHERE company IS NOT NULL GROUP BY ALL
)
SELECT company, mode_key, shipment_count,
       CASE WHEN sum(shipment_count) OVER (PARTITION BY company) > 0
            THEN shipment_count / sum(shipment_count) OVER (PARTITION BY company) END AS share,
       total_charge
FROM m
