,
g AS (SELECT department, category, count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(38,2) AS total_spend,
             round(avg(amount)::DECIMAL(38,6), 2)::DECIMAL(38,2) AS avg_per_txn
      FROM normal GROUP BY department, category)
SELECT row_number() OVER (ORDER BY total_spend DESC NULLS LAST, department ASC NULLS LAST, category ASC NULLS LAST)::INTEGER AS rank,
       department, category, txn_count, total_spend, avg_per_txn
FROM g ORDER BY total_spend DESC NULLS LAST, department ASC NULLS LAST, category ASC NULLS LAST LIMIT 15
