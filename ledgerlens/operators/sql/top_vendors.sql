,
g AS (SELECT vendor, department, count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(38,2) AS total_spend
      FROM normal WHERE vendor <> 'Unknown Vendor' GROUP BY vendor, department)
SELECT row_number() OVER (ORDER BY total_spend DESC NULLS LAST, vendor ASC NULLS LAST, department ASC NULLS LAST)::INTEGER AS rank,
       vendor, department, txn_count, total_spend
FROM g ORDER BY total_spend DESC NULLS LAST, vendor ASC NULLS LAST, department ASC NULLS LAST LIMIT 10
