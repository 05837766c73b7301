,
a AS (SELECT coalesce(sum(amount), 0) AS ta FROM slice),
b AS (SELECT coalesce(sum(budget_amount), 0) AS tb FROM clean_budget
      WHERE department IN (SELECT department FROM clean WHERE department IS NOT NULL)),
f AS (SELECT count_if(is_anomaly) AS ac, coalesce(sum(CASE WHEN is_refund THEN amount END), 0) AS rt FROM clean)
SELECT ta::DECIMAL(38,2) AS total_actual, tb::DECIMAL(38,2) AS total_budget, (ta - tb)::DECIMAL(38,2) AS variance,
       CASE WHEN tb > 0 THEN (CASE WHEN (tb) = 0 OR (tb) IS NULL OR (ta - tb) IS NULL THEN NULL ELSE round((((ta - tb) * 100)::DOUBLE / (tb)::DOUBLE)::DECIMAL(38,6), 1) END)::DECIMAL(38,1) ELSE 0 END::DECIMAL(38,1) AS variance_pct,
       CASE WHEN ta > tb THEN 'OVER BUDGET' ELSE 'Under Budget' END AS budget_status,
       ac::BIGINT AS anomaly_count, rt::DECIMAL(38,2) AS refund_total
FROM a, b, f
