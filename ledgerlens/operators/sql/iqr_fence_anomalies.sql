,
q AS (SELECT quantile_cont(amount::DOUBLE, 0.25) AS q1, quantile_cont(amount::DOUBLE, 0.75) AS q3
      FROM clean WHERE amount IS NOT NULL)
SELECT txn_id, amount, q1, q3, q3 + 3 * (q3 - q1) AS fence
FROM clean, q WHERE amount::DOUBLE > q3 + 3 * (q3 - q1)
