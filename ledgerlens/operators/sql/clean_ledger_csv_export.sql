
SELECT txn_id, txn_date, department, category, vendor, amount, status, memo, month, quarter, year, is_anomaly, is_refund FROM clean
