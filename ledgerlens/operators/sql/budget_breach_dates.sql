,
plan AS (
    SELECT department, year, month, sum(budget_amount) AS budget FROM clean_budget
    WHERE department IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL HAVING count(budget_amount) > 0),
days AS (
    SELECT DISTINCT p.department, p.year, p.month, n.txn_date,
        (SELECT sum(amount) FROM normal m WHERE m.department = p.department AND m.year = p.year AND m.month = p.month AND m.txn_date <= n.txn_date) AS so_far
    FROM plan p JOIN normal n ON n.department = p.department AND n.year = p.year AND n.month = p.month
    WHERE n.amount IS NOT NULL),
breach AS (
    SELECT d.department, d.year, d.month, min(d.txn_date) FILTER (d.so_far > p.budget) AS breach_date, max(d.so_far) AS month_spend
    FROM days d JOIN plan p USING (department, year, month) GROUP BY ALL)
SELECT p.department, p.year, p.month, p.budget::DECIMAL(38,2) AS budget, b.breach_date,
    coalesce(d.so_far, b.month_spend, 0)::DECIMAL(38,2) AS spend_to_breach, coalesce(b.month_spend, 0)::DECIMAL(38,2) AS month_spend
FROM plan p LEFT JOIN breach b USING (department, year, month)
LEFT JOIN days d ON d.department = p.department AND d.year = p.year AND d.month = p.month AND d.txn_date = b.breach_date
