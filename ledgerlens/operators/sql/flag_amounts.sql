
SELECT txn_id, __amount AS amount, coalesce(abs(__amount) > 400000, false) AS is_anomaly, coalesce(__amount < 0, false) AS is_refund FROM parsed_lines
