,
paid AS (SELECT * FROM normal WHERE txn_date IS NOT NULL AND amount > 0 AND vendor <> 'Unknown Vendor'),
ends AS (SELECT DISTINCT vendor, department, txn_date AS last_date FROM paid)
SELECT e.vendor, e.department, e.last_date, min(p.txn_date) AS first_date, count(*) AS payments, sum(p.amount)::DECIMAL(38,2) AS total_amount
FROM ends e JOIN paid p ON p.vendor = e.vendor AND p.department IS NOT DISTINCT FROM e.department
    AND p.txn_date BETWEEN e.last_date - 6 AND e.last_date
GROUP BY e.vendor, e.department, e.last_date
HAVING count(*) >= 2 AND sum(p.amount) > 400000
