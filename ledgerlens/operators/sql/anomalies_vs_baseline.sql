,
b AS (SELECT avg(amount)::DECIMAL(38,6)::DOUBLE AS baseline FROM clean WHERE NOT is_anomaly)
SELECT txn_id, amount, baseline, CASE WHEN baseline = 0 THEN NULL ELSE amount::DOUBLE / baseline END AS ratio
FROM clean, b WHERE is_anomaly
