,
g AS (SELECT department, status, count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(38,2) AS total_spend
      FROM normal GROUP BY department, status)
SELECT department, status, txn_count, total_spend,
       (CASE WHEN (sum(total_spend) OVER (PARTITION BY department)) = 0 OR (sum(total_spend) OVER (PARTITION BY department)) IS NULL OR (total_spend) IS NULL THEN NULL ELSE round((((total_spend) * 100)::DOUBLE / (sum(total_spend) OVER (PARTITION BY department))::DOUBLE)::DECIMAL(38,6), 1) END)::DECIMAL(38,1) AS share_pct
FROM g
