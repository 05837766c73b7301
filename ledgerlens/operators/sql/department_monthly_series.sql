,
a AS (SELECT month, department, sum(amount) AS actual_spend FROM normal GROUP BY month, department),
b AS (SELECT month, department, sum(budget_amount) AS budget_amount FROM clean_budget GROUP BY month, department),
r AS (SELECT a.month, a.department, a.actual_spend::DECIMAL(38,2) AS actual_spend, b.budget_amount::DECIMAL(38,2) AS budget_amount,
             (a.actual_spend - b.budget_amount)::DECIMAL(38,2) AS variance
      FROM a LEFT JOIN b ON a.month = b.month AND a.department = b.department)

SELECT month, CASE WHEN month BETWEEN 1 AND 12 THEN strftime(make_date(2000, month, 1), '%b') END AS month_label, department, actual_spend, budget_amount, variance
FROM r WHERE department IN ('Engineering', 'Marketing', 'Sales', 'Finance', 'Operations', 'HR')
