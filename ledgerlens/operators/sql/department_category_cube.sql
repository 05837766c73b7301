
SELECT department, category, year, grouping(department, category, year)::INTEGER AS level_mask,
       count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(38,2) AS total_spend
FROM normal GROUP BY CUBE (department, category, year)
