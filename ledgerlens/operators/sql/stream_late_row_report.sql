
SELECT received_at::DATE AS received_date, count(*)::BIGINT AS rows,
       count_if(__date < date_trunc('month', received_at::DATE) - INTERVAL 1 MONTH)::BIGINT AS late_rows,
       sum(CASE WHEN __date < date_trunc('month', received_at::DATE) - INTERVAL 1 MONTH THEN __amount END)::DECIMAL(38,2) AS late_amount
FROM parsed_lines WHERE NOT __blank AND __date IS NOT NULL GROUP BY 1
