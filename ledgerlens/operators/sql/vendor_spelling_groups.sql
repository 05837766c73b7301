,
texts AS (SELECT vendor, count(*) AS n, sum(CASE WHEN NOT is_refund AND NOT is_anomaly THEN amount END) AS spend
          FROM clean GROUP BY vendor),
keyed AS (SELECT lower(upper(trim(regexp_replace(vendor, '[\s\pZ\x{85}\x{0B}]+', ' ', 'g')))) AS vendor_key, vendor, n, spend
          FROM texts)
SELECT vendor_key, list_sort(list(vendor)) AS spellings, sum(n)::BIGINT AS rows, sum(spend)::DECIMAL(38,2) AS normal_spend
FROM keyed GROUP BY vendor_key HAVING count(*) >= 2
