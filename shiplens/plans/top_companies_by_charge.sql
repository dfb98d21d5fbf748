-- Top 10 companies by charge over the 365 days before 2024-07-01, ties sharing a rank.
WITH t AS (
  SELECT company, coalesce(sum(charge), 0.0) AS total_charge FROM shipments
  WHERE company IS NOT NULL AND CAST(date_generated AS DATE) BETWEEN DATE '2023-07-02' AND DATE '2024-06-30'
  GROUP BY company
)
SELECT company, total_charge, CAST(rank() OVER (ORDER BY total_charge DESC) AS INTEGER) AS rank FROM t
QUALIFY rank() OVER (ORDER BY total_charge DESC) <= 10
