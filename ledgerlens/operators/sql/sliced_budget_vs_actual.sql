,
a AS (SELECT department, coalesce(sum(amount), 0) AS actual_spend FROM slice GROUP BY department),
b AS (SELECT department, coalesce(sum(budget_amount), 0) AS total_budget FROM clean_budget
      WHERE department IN (SELECT department FROM clean WHERE department IS NOT NULL) GROUP BY department)
SELECT a.department, a.actual_spend::DECIMAL(38,2) AS actual_spend, b.total_budget::DECIMAL(38,2) AS total_budget,
       (CASE WHEN (b.total_budget) = 0 OR (b.total_budget) IS NULL OR (a.actual_spend - b.total_budget) IS NULL THEN NULL ELSE round_even((((a.actual_spend - b.total_budget) * 100)::DOUBLE / (b.total_budget)::DOUBLE)::DECIMAL(38,6), 1) END)::DECIMAL(38,1) AS variance_pct,
       CASE WHEN a.actual_spend > b.total_budget THEN 'OVER BUDGET' ELSE 'Under Budget' END AS status
FROM a JOIN b ON a.department = b.department
