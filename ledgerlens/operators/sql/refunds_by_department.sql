
SELECT department, count(*)::BIGINT AS refund_count, sum(amount)::DECIMAL(38,2) AS total_refunded
FROM clean WHERE is_refund GROUP BY department
