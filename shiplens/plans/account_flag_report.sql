-- Flag report: rows that just reached Tier 2 or Tier 3, with tier, flag and outlier margin.
WITH q AS (
  SELECT quantile_cont(margin, 0.25) AS q1, quantile_cont(margin, 0.75) AS q3
  FROM accounts WHERE margin IS NOT NULL AND NOT isnan(margin)
), f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT a.*,
       CASE WHEN a.active_months IS NULL OR isnan(a.active_months) THEN 'No Tier Assigned'
            WHEN a.active_months <= 12 THEN 'Tier 1'
            WHEN a.active_months >= 13 AND a.active_months <= 24 THEN 'Tier 2'
            WHEN a.active_months >= 25 THEN 'Tier 3'
            ELSE 'No Tier Assigned' END AS tier_status,
       CASE WHEN a.active_months = 13 THEN 'New Tier 2 Status' ELSE 'New Tier 3 Status' END AS flagged_tier,
       CASE WHEN a.margin IS NOT NULL AND NOT isnan(a.margin) AND (a.margin < f.lo OR a.margin > f.hi)
            THEN a.margin END AS margin_outlier
FROM accounts a, f
WHERE a.active_months = 13 OR a.active_months = 25
