-- Exact quartiles of margin (nulls and NaN left out), IQR and fences.
WITH q AS (
  SELECT count(*) AS n, quantile_cont(margin, 0.25) AS q1, quantile_cont(margin, 0.75) AS q3
  FROM accounts WHERE margin IS NOT NULL AND NOT isnan(margin)
)
SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
