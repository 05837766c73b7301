,
a AS (SELECT year, month, department, sum(amount) AS actual_spend FROM normal GROUP BY year, month, department),
b AS (SELECT year, month, department, sum(budget_amount) AS budget_amount FROM clean_budget GROUP BY year, month, department),
r AS (SELECT a.year, a.month, a.department, a.actual_spend::DECIMAL(38,2) AS actual_spend, b.budget_amount::DECIMAL(38,2) AS budget_amount,
             (a.actual_spend - b.budget_amount)::DECIMAL(38,2) AS variance
      FROM a LEFT JOIN b ON a.year = b.year AND a.month = b.month AND a.department = b.department)
SELECT * FROM r
