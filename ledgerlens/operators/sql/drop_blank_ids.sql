
SELECT txn_id, txn_date, department, category, vendor, amount, status, memo, source_file, received_at FROM expense_lines
WHERE trim(txn_id) <> ''
