-- Shipments whose charge per pound lies strictly outside the interquartile fences of their transport mode.
WITH rated AS (
  SELECT company, bol, upper(trim(mode)) AS mode_key, charge, total_weight, charge / total_weight AS rate
  FROM shipments WHERE mode IS NOT NULL AND charge > 0 AND total_weight > 0
), q AS (
  SELECT mode_key, quantile_cont(rate, 0.25) AS q1, quantile_cont(rate, 0.75) AS q3 FROM rated GROUP BY mode_key
)
SELECT company, bol, mode_key, charge, total_weight, rate,
  q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM rated JOIN q USING (mode_key)
WHERE rate < q1 - 1.5 * (q3 - q1) OR rate > q3 + 1.5 * (q3 - q1)
