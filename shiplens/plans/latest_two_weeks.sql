-- Each company's two highest supplied weeks among rows dated in 2023, with row counts.
WITH w AS (
  SELECT company, week_num, count(*) AS shipment_count FROM shipments
  WHERE year(date_generated) = 2023 AND company IS NOT NULL AND week_num IS NOT NULL GROUP BY ALL
)
SELECT company, week_num, shipment_count FROM w
QUALIFY row_number() OVER (PARTITION BY company ORDER BY week_num DESC) <= 2
