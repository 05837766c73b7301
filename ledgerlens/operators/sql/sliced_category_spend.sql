
SELECT department, category, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_spend
FROM slice WHERE category IS NOT NULL GROUP BY department, category HAVING coalesce(sum(amount), 0) > 0
