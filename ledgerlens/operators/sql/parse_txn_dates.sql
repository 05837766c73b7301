
SELECT txn_id, txn_date AS raw_date, __date AS txn_date, month(__date)::INTEGER AS month, quarter(__date)::INTEGER AS quarter, year(__date)::INTEGER AS year FROM parsed_lines
