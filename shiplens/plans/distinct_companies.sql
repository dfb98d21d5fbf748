-- Every distinct non-null company.
SELECT DISTINCT company FROM shipments WHERE company IS NOT NULL
