
SELECT 'month' AS grain, department, year, month, count(*)::BIGINT AS lines, sum(budget_amount)::DECIMAL(38,2) AS budget
FROM clean_budget GROUP BY department, year, month
UNION ALL
SELECT 'department', department, NULL::INTEGER, NULL::INTEGER, count(*)::BIGINT, sum(budget_amount)::DECIMAL(38,2)
FROM clean_budget GROUP BY department
