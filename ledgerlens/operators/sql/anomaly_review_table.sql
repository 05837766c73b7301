
SELECT txn_id AS "Transaction ID", strftime(txn_date, '%Y-%m-%d') AS "Date", department AS "Department",
       category AS "Category", vendor AS "Vendor",
       '₱' || format('{:,.0f}', round_even(amount, 0)::DOUBLE) AS "Amount", status AS "Status"
FROM clean WHERE is_anomaly
