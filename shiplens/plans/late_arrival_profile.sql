-- Late rows per month of shipment.
WITH d AS (
  SELECT CAST(date_trunc('month', date_generated) AS DATE) AS month,
         epoch_us(loaded_at - date_generated) / 86400000000.0 AS delay
  FROM shipments WHERE date_generated IS NOT NULL
)
SELECT month, count(*) AS row_count, count(*) FILTER (WHERE delay > 2) AS late_rows,
       count(*) FILTER (WHERE delay > 2) / count(*) AS late_share, max(delay) AS max_delay_days
FROM d GROUP BY month
