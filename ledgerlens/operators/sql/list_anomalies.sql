
SELECT txn_id, txn_date, department, category, vendor, amount, status FROM clean WHERE is_anomaly ORDER BY amount DESC
