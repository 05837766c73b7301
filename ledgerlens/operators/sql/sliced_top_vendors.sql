,
g AS (SELECT vendor, department, coalesce(sum(amount), 0) AS spend, count(amount) AS n
      FROM slice WHERE vendor <> 'Unknown Vendor' GROUP BY vendor, department
      ORDER BY spend DESC, vendor, department LIMIT 10)
SELECT vendor AS "Vendor", department AS "Department",
       '₱' || format('{:,.0f}', round_even(spend, 0)::DOUBLE) AS "Total Spend", n::BIGINT AS "# Transactions"
FROM g
