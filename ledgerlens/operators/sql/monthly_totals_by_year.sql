
SELECT year, month, CASE WHEN month BETWEEN 1 AND 12 THEN strftime(make_date(2000, month, 1), '%b') END AS month_label, count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(38,2) AS total_spend
FROM normal GROUP BY year, month
