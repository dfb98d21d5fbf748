-- Minimum, 1/3, 2/3 and maximum quantile of lifetime shipment counts.
WITH c AS (SELECT company, count(bol) AS n FROM shipments WHERE company IS NOT NULL GROUP BY company)
SELECT quantile_cont(n, 0.0) AS q0, quantile_cont(n, 1.0 / 3) AS q1_3, quantile_cont(n, 2.0 / 3) AS q2_3,
       quantile_cont(n, 1.0) AS q1
FROM c
