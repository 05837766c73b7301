
SELECT txn_id, txn_date, department, category, vendor, amount, status, received_at FROM kept
