,
a AS (SELECT department, year, sum(amount) AS actual_spend FROM normal GROUP BY ALL),
b AS (SELECT department, year, sum(budget_amount) AS total_budget FROM clean_budget GROUP BY ALL),
r AS (
    SELECT a.department, a.year, a.actual_spend, b.total_budget, a.actual_spend - b.total_budget AS variance
    FROM a LEFT JOIN b ON a.department = b.department AND a.year = b.year)
SELECT r.department, r.year, r.actual_spend::DECIMAL(38,2) AS actual_spend, r.total_budget::DECIMAL(38,2) AS total_budget, r.variance::DECIMAL(38,2) AS variance,
    round((r.variance::DOUBLE * 100 / nullif(r.total_budget, 0)::DOUBLE)::DECIMAL(38,6), 1)::DECIMAL(38,1) AS variance_pct,
    CASE WHEN r.actual_spend > r.total_budget THEN 'OVER BUDGET' ELSE 'Under Budget' END AS budget_status,
    (r.actual_spend - p.actual_spend)::DECIMAL(38,2) AS spend_change, (r.variance - p.variance)::DECIMAL(38,2) AS variance_change
FROM r LEFT JOIN r p ON p.department IS NOT DISTINCT FROM r.department AND p.year = r.year - 1
