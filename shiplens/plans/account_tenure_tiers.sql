-- Tenure tier and new-tier flag of every account row.
SELECT *,
       CASE WHEN active_months IS NULL OR isnan(active_months) THEN 'No Tier Assigned'
            WHEN active_months <= 12 THEN 'Tier 1'
            WHEN active_months >= 13 AND active_months <= 24 THEN 'Tier 2'
            WHEN active_months >= 25 THEN 'Tier 3'
            ELSE 'No Tier Assigned' END AS tier_status,
       CASE WHEN active_months = 13 THEN 'New Tier 2 Status'
            WHEN active_months = 25 THEN 'New Tier 3 Status'
            ELSE 'No Status Change' END AS flagged_tier
FROM accounts
