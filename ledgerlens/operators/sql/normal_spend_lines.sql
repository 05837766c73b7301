
SELECT txn_id, txn_date, department, category, vendor, amount, status, month, quarter, year FROM normal
