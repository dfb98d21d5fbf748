-- Monthly counts from 2022-07 to 2024-06 against the same month a year earlier.
WITH m AS (
  SELECT company, CAST(date_trunc('month', date_generated) AS DATE) AS month, count(bol) AS c
  FROM shipments WHERE company IS NOT NULL AND date_generated IS NOT NULL GROUP BY ALL
), keys AS (
  SELECT company, month FROM m WHERE month BETWEEN DATE '2022-07-01' AND DATE '2024-06-01'
  UNION
  SELECT company, CAST(month + INTERVAL 1 YEAR AS DATE) FROM m
  WHERE CAST(month + INTERVAL 1 YEAR AS DATE) BETWEEN DATE '2022-07-01' AND DATE '2024-06-01'
)
SELECT k.company, k.month, coalesce(cur.c, 0) AS shipment_count, coalesce(pri.c, 0) AS prior_count,
       CASE WHEN coalesce(pri.c, 0) > 0 THEN (coalesce(cur.c, 0) - pri.c) / pri.c END AS growth
FROM keys k
LEFT JOIN m cur ON cur.company = k.company AND cur.month = k.month
LEFT JOIN m pri ON pri.company = k.company AND pri.month = CAST(k.month - INTERVAL 1 YEAR AS DATE)
WHERE coalesce(cur.c, 0) > 0 OR coalesce(pri.c, 0) > 0
