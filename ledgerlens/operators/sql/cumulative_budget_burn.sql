,
bl AS (SELECT department, year, month, sum(budget_amount) AS b FROM clean_budget
       WHERE month BETWEEN 1 AND 12 AND department IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
sp AS (SELECT department, year, month, sum(amount) AS s FROM normal
       WHERE department IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
ytd AS (
    SELECT x.department, x.year, x.month,
           coalesce((SELECT sum(s) FROM sp WHERE sp.department = x.department AND sp.year = x.year AND sp.month <= x.month), 0) AS ytd_spend,
           coalesce((SELECT sum(b) FROM bl y WHERE y.department = x.department AND y.year = x.year AND y.month <= x.month), 0) AS ytd_budget
    FROM bl x)
SELECT department, year, month, ytd_spend::DECIMAL(38,2) AS ytd_spend, ytd_budget::DECIMAL(38,2) AS ytd_budget,
       (CASE WHEN (ytd_budget) = 0 OR (ytd_budget) IS NULL OR (ytd_spend) IS NULL THEN NULL ELSE round((((ytd_spend) * 100)::DOUBLE / (ytd_budget)::DOUBLE)::DECIMAL(38,6), 1) END)::DECIMAL(38,1) AS burn_pct
FROM ytd
