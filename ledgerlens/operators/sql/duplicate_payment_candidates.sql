,
c AS (SELECT txn_id, vendor, amount, txn_date FROM clean
      WHERE txn_date IS NOT NULL AND amount > 0 AND vendor <> 'Unknown Vendor')
SELECT x.txn_id AS txn_id_a, y.txn_id AS txn_id_b, x.vendor, x.amount, x.txn_date AS date_a, y.txn_date AS date_b,
       abs(y.txn_date - x.txn_date)::INTEGER AS days_apart
FROM c x JOIN c y ON x.vendor = y.vendor AND x.amount = y.amount AND x.txn_id < y.txn_id
                 AND abs(y.txn_date - x.txn_date) <= 3
