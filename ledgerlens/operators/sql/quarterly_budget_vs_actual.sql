,
a AS (SELECT year, quarter, department, sum(amount) AS actual_spend FROM normal GROUP BY ALL),
b AS (SELECT year, (month - 1) // 3 + 1 AS quarter, department, sum(budget_amount) AS budget
      FROM clean_budget WHERE month BETWEEN 1 AND 12 GROUP BY ALL)
SELECT a.year, a.quarter, a.department, a.actual_spend::DECIMAL(38,2) AS actual_spend, b.budget::DECIMAL(38,2) AS budget,
       (a.actual_spend - b.budget)::DECIMAL(38,2) AS variance,
       CASE WHEN a.actual_spend > b.budget THEN 'OVER BUDGET' ELSE 'Under Budget' END AS budget_status
FROM a LEFT JOIN b ON a.year = b.year AND a.quarter = b.quarter AND a.department = b.department
