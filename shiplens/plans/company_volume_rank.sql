-- Volume rank against the exact 1/3 and 2/3 quantiles, compared as fractions.
WITH c AS (SELECT company, count(bol) AS shipment_count FROM shipments WHERE company IS NOT NULL GROUP BY company),
s AS (SELECT shipment_count AS v, row_number() OVER (ORDER BY shipment_count) - 1 AS i, count(*) OVER () AS n FROM c),
cut AS (
  SELECT k, (n - 1) * k // 3 AS lo_i, (n - 1) * k % 3 AS rem FROM (SELECT DISTINCT n FROM s), (VALUES (1), (2)) t(k)
),
pts AS (
  SELECT cut.k, cut.rem,
         max(CASE WHEN s.i = cut.lo_i THEN s.v END) AS lo,
         max(CASE WHEN s.i = cut.lo_i + (CASE WHEN cut.rem > 0 THEN 1 ELSE 0 END) THEN s.v END) AS hi
  FROM cut, s GROUP BY cut.k, cut.rem
)
SELECT c.company, c.shipment_count,
       CASE WHEN 3 * c.shipment_count >= 3 * p2.lo + p2.rem * (p2.hi - p2.lo) THEN 1
            WHEN 3 * c.shipment_count >= 3 * p1.lo + p1.rem * (p1.hi - p1.lo) THEN 2
            ELSE 3 END AS volume_rank
FROM c, (SELECT * FROM pts WHERE k = 1) p1, (SELECT * FROM pts WHERE k = 2) p2
