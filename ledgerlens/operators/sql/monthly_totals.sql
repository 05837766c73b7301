
SELECT month, count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(38,2) AS total_spend FROM normal GROUP BY month
