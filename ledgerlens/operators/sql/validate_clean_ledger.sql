
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT department)::BIGINT AS unique_depts,
       sum(CASE WHEN amount IS NULL THEN 1 END)::BIGINT AS null_amounts,
       sum(CASE WHEN is_anomaly THEN 1 END)::BIGINT AS anomalies,
       sum(CASE WHEN is_refund THEN 1 END)::BIGINT AS refunds,
       min(txn_date) AS earliest_date, max(txn_date) AS latest_date
FROM clean
