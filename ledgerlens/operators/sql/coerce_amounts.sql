
SELECT txn_id, amount AS raw_amount, __amount AS amount FROM parsed_lines
