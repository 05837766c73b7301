
SELECT year, month, department, count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(38,2) AS spend FROM normal GROUP BY year, month, department
