-- Every account row with its margin when it is an outlier, else null.
WITH q AS (
  SELECT quantile_cont(margin, 0.25) AS q1, quantile_cont(margin, 0.75) AS q3
  FROM accounts WHERE margin IS NOT NULL AND NOT isnan(margin)
), f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT a.*, CASE WHEN a.margin IS NOT NULL AND NOT isnan(a.margin) AND (a.margin < f.lo OR a.margin > f.hi)
                 THEN a.margin END AS margin_outlier
FROM accounts a, f
