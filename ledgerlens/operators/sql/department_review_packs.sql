,
plan AS (SELECT department, coalesce(sum(budget_amount), 0) AS budget FROM clean_budget WHERE department IS NOT NULL GROUP BY department),
items AS (
    SELECT department, 'budget' AS panel, 'total' AS item, sum(amount) AS amount FROM slice GROUP BY department
    UNION ALL SELECT department, 'trend', month::VARCHAR, sum(amount) FROM slice GROUP BY department, month
    UNION ALL SELECT department, 'category', category, sum(amount) FROM slice WHERE category IS NOT NULL GROUP BY department, category HAVING sum(amount) > 0
    UNION ALL SELECT * FROM (
        SELECT department, 'vendor', vendor, sum(amount) AS s FROM slice WHERE vendor <> 'Unknown Vendor' GROUP BY department, vendor
        QUALIFY row_number() OVER (PARTITION BY department ORDER BY coalesce(s, 0) DESC, vendor) <= 10))
SELECT i.department, i.panel, i.item, coalesce(i.amount, 0)::DECIMAL(38,2) AS amount,
    CASE WHEN i.panel = 'budget' THEN p.budget END::DECIMAL(38,2) AS budget
FROM items i LEFT JOIN plan p ON p.department = i.department
WHERE i.panel <> 'budget' OR p.budget IS NOT NULL
