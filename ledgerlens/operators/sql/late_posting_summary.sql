
SELECT year(received_at)::INTEGER AS landed_year, month(received_at)::INTEGER AS landed_month,
       count(*)::BIGINT AS landed, count(__date)::BIGINT AS dated,
       count_if(received_at::DATE - __date > 30)::BIGINT AS late,
       sum(CASE WHEN received_at::DATE - __date > 30 THEN __amount END)::DECIMAL(38,6) AS late_amount,
       max(received_at::DATE - __date)::INTEGER AS max_lag_days
FROM parsed_lines WHERE NOT __blank GROUP BY 1, 2
