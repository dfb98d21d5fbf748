-- Count, largest and smallest margin outlier.
WITH q AS (
  SELECT quantile_cont(margin, 0.25) AS q1, quantile_cont(margin, 0.75) AS q3
  FROM accounts WHERE margin IS NOT NULL AND NOT isnan(margin)
), f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT count(*) AS outlier_count, max(a.margin) AS max_outlier, min(a.margin) AS min_outlier
FROM accounts a, f
WHERE a.margin IS NOT NULL AND NOT isnan(a.margin) AND (a.margin < f.lo OR a.margin > f.hi)
