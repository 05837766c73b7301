,
a AS (SELECT department, sum(amount) AS actual_spend FROM normal GROUP BY department),
b AS (SELECT department, sum(budget_amount) AS total_budget FROM clean_budget GROUP BY department),
r AS (
    SELECT a.department, a.actual_spend::DECIMAL(38,2) AS actual_spend, b.total_budget::DECIMAL(38,2) AS total_budget,
           (a.actual_spend - b.total_budget)::DECIMAL(38,2) AS variance,
           (CASE WHEN (b.total_budget) = 0 OR (b.total_budget) IS NULL OR (a.actual_spend - b.total_budget) IS NULL THEN NULL ELSE round((((a.actual_spend - b.total_budget) * 100)::DOUBLE / (b.total_budget)::DOUBLE)::DECIMAL(38,6), 1) END)::DECIMAL(38,1) AS variance_pct,
           CASE WHEN a.actual_spend > b.total_budget THEN 'OVER BUDGET' ELSE 'Under Budget' END AS budget_status
    FROM a LEFT JOIN b ON a.department = b.department)

SELECT department, variance, variance_pct,
       row_number() OVER (ORDER BY variance DESC NULLS LAST, department ASC NULLS LAST)::INTEGER AS variance_position,
       row_number() OVER (ORDER BY variance_pct ASC NULLS LAST, department ASC NULLS LAST)::INTEGER AS pct_position,
       coalesce(variance_pct > 0, false) AS is_above,
       CASE WHEN variance_pct IS NULL THEN NULL ELSE printf('%+.1f%%', variance_pct::DOUBLE) END AS pct_label
FROM r
