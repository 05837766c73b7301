,
m AS (SELECT department, year, month, coalesce(sum(amount), 0) AS spend, year * 12 + month - 1 AS idx
      FROM normal WHERE txn_date IS NOT NULL AND department IS NOT NULL GROUP BY department, year, month),
w AS (SELECT *, lag(idx) OVER (PARTITION BY department ORDER BY idx) AS pidx,
             lag(spend) OVER (PARTITION BY department ORDER BY idx) AS pspend FROM m),
p AS (SELECT department, year, month, spend,
             CASE WHEN pidx IS NULL THEN NULL WHEN pidx = idx - 1 THEN pspend ELSE 0 END AS previous_spend FROM w)
SELECT department, year, month, spend::DECIMAL(38,2) AS spend, previous_spend::DECIMAL(38,2) AS previous_spend,
       (spend - previous_spend)::DECIMAL(38,2) AS change, (CASE WHEN (previous_spend) = 0 OR (previous_spend) IS NULL OR (spend - previous_spend) IS NULL THEN NULL ELSE round((((spend - previous_spend) * 100)::DOUBLE / (previous_spend)::DOUBLE)::DECIMAL(38,6), 1) END)::DECIMAL(38,1) AS change_pct
FROM p
