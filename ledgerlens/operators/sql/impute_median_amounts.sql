
SELECT t.txn_id, t.department AS raw_department,
       round_even(coalesce(t.amount::DECIMAL(38,10), m.med), 2)::DECIMAL(18,2) AS amount,
       t.amount IS NULL AS was_null
FROM typed t LEFT JOIN medians m ON t.department = m.department
