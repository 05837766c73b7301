
SELECT 'month' AS grain, department, year, month, count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(38,2) AS spend
FROM normal GROUP BY department, year, month
UNION ALL
SELECT 'department', department, NULL::INTEGER, NULL::INTEGER, count(*)::BIGINT, sum(amount)::DECIMAL(38,2)
FROM normal GROUP BY department
