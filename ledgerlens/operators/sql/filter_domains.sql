,
v AS (
    SELECT DISTINCT 'department' AS dimension, department AS value, NULL::INTEGER AS num FROM clean WHERE department IS NOT NULL
    UNION ALL SELECT DISTINCT 'month', month::VARCHAR, month FROM clean WHERE month IS NOT NULL
    UNION ALL SELECT DISTINCT 'status', status, NULL::INTEGER FROM clean WHERE status IS NOT NULL)
SELECT dimension, value,
       CASE WHEN dimension = 'month' THEN CASE WHEN num BETWEEN 1 AND 12 THEN strftime(make_date(2000, num, 1), '%b') END ELSE value END AS label,
       NOT (dimension = 'status' AND value = 'Flagged') AS selected,
       row_number() OVER (PARTITION BY dimension ORDER BY num ASC NULLS LAST, value)::INTEGER AS position
FROM v
