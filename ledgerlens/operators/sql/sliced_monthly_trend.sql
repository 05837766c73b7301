
SELECT department, month, CASE WHEN month BETWEEN 1 AND 12 THEN strftime(make_date(2000, month, 1), '%b') END AS month_label, coalesce(sum(amount), 0)::DECIMAL(38,2) AS spend
FROM slice GROUP BY department, month
