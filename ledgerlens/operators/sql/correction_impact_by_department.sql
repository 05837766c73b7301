-- uses: merged (m_ CTEs are the clean ledger of lines and corrections together)
,
bf AS (SELECT department, sum(CASE WHEN NOT is_refund AND NOT is_anomaly THEN amount END) AS sb,
              sum(CASE WHEN is_refund THEN amount END) AS rb, count_if(is_anomaly) AS ab FROM clean GROUP BY department),
af AS (SELECT department, sum(CASE WHEN NOT is_refund AND NOT is_anomaly THEN amount END) AS sa,
              sum(CASE WHEN is_refund THEN amount END) AS ra, count_if(is_anomaly) AS aa FROM m_clean GROUP BY department),
ch AS (SELECT n.department, count(*) AS c FROM m_clean n LEFT JOIN clean o ON n.txn_id = o.txn_id
       WHERE o.txn_id IS NULL OR o IS DISTINCT FROM n GROUP BY n.department),
k AS (SELECT department FROM bf UNION SELECT department FROM af)
SELECT k.department, bf.sb::DECIMAL(38,2) AS spend_before, af.sa::DECIMAL(38,2) AS spend_after, bf.rb::DECIMAL(38,2) AS refunds_before,
       af.ra::DECIMAL(38,2) AS refunds_after, coalesce(bf.ab, 0)::BIGINT AS anomalies_before,
       coalesce(af.aa, 0)::BIGINT AS anomalies_after, coalesce(ch.c, 0)::BIGINT AS changed_ids
FROM k LEFT JOIN bf ON k.department IS NOT DISTINCT FROM bf.department
       LEFT JOIN af ON k.department IS NOT DISTINCT FROM af.department
       LEFT JOIN ch ON k.department IS NOT DISTINCT FROM ch.department
