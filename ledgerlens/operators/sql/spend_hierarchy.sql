,
leaves AS (SELECT department, category, coalesce(sum(amount), 0) AS total_spend
           FROM slice WHERE category IS NOT NULL GROUP BY department, category HAVING coalesce(sum(amount), 0) > 0)
SELECT 'category' AS level, department, category, total_spend::DECIMAL(38,2) AS total_spend FROM leaves
UNION ALL
SELECT 'department', department, NULL, sum(total_spend)::DECIMAL(38,2) FROM leaves GROUP BY department
