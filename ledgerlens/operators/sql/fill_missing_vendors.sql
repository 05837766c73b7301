
SELECT vendor AS raw_vendor, CASE WHEN vendor IS NULL OR vendor = '' THEN 'Unknown Vendor' ELSE vendor END AS vendor,
       count(*)::BIGINT AS rows
FROM expense_lines GROUP BY vendor
