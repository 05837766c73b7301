,
sp AS (SELECT department, year, month, sum(amount) AS spend FROM normal
       WHERE department IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
bl AS (SELECT department, year, month, sum(budget_amount) AS budget FROM clean_budget
       WHERE department IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT coalesce(sp.department, bl.department) AS department, coalesce(sp.year, bl.year) AS year,
       coalesce(sp.month, bl.month) AS month,
       CASE WHEN bl.department IS NULL THEN 'spend_without_budget' ELSE 'budget_without_spend' END AS gap,
       sp.spend::DECIMAL(38,2) AS spend, bl.budget::DECIMAL(38,2) AS budget
FROM sp FULL OUTER JOIN bl ON sp.department = bl.department AND sp.year = bl.year AND sp.month = bl.month
WHERE sp.department IS NULL OR bl.department IS NULL
