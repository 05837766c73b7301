,
a AS (SELECT department, sum(amount) AS actual_spend FROM normal GROUP BY department),
b AS (SELECT department, sum(budget_amount) AS total_budget FROM clean_budget GROUP BY department),
r AS (
    SELECT a.department, a.actual_spend::DECIMAL(38,2) AS actual_spend, b.total_budget::DECIMAL(38,2) AS total_budget,
           (a.actual_spend - b.total_budget)::DECIMAL(38,2) AS variance,
           (CASE WHEN (b.total_budget) = 0 OR (b.total_budget) IS NULL OR (a.actual_spend - b.total_budget) IS NULL THEN NULL ELSE round((((a.actual_spend - b.total_budget) * 100)::DOUBLE / (b.total_budget)::DOUBLE)::DECIMAL(38,6), 1) END)::DECIMAL(38,1) AS variance_pct,
           CASE WHEN a.actual_spend > b.total_budget THEN 'OVER BUDGET' ELSE 'Under Budget' END AS budget_status
    FROM a LEFT JOIN b ON a.department = b.department)
,
t AS (SELECT coalesce(sum(amount), 0) AS ts FROM normal),
tb AS (SELECT coalesce(sum(budget_amount), 0) AS tb FROM clean_budget),
an AS (SELECT count_if(is_anomaly) AS ac FROM clean),
rp AS (SELECT count_if(budget_status = 'OVER BUDGET') AS ob, count(*) AS n FROM r)
SELECT ts::DECIMAL(38,2) AS total_spend, tb::DECIMAL(38,2) AS total_budget, (ts - tb)::DECIMAL(38,2) AS variance,
       (CASE WHEN (tb) = 0 OR (tb) IS NULL OR (ts - tb) IS NULL THEN NULL ELSE round((((ts - tb) * 100)::DOUBLE / (tb)::DOUBLE)::DECIMAL(38,6), 1) END)::DECIMAL(38,1) AS variance_pct, ac::BIGINT AS anomaly_count,
       ob::BIGINT AS departments_over_budget, n::BIGINT AS departments_reported
FROM t, tb, an, rp
