
SELECT txn_id, source_file, received_at, 'blank_id' AS issue FROM parsed_lines WHERE __blank
UNION ALL
SELECT txn_id, source_file, received_at, 'bad_date' AS issue FROM parsed_lines WHERE NOT __blank AND __date IS NULL
UNION ALL
SELECT txn_id, source_file, received_at, 'bad_amount' AS issue FROM parsed_lines WHERE NOT __blank AND __amount IS NULL
UNION ALL
SELECT txn_id, source_file, received_at, 'missing_vendor' AS issue FROM parsed_lines WHERE NOT __blank AND (vendor IS NULL OR vendor = '')
UNION ALL
SELECT txn_id, source_file, received_at, 'missing_department' AS issue FROM parsed_lines WHERE NOT __blank AND regexp_replace(coalesce(department, ''), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = ''
UNION ALL
SELECT txn_id, source_file, received_at, 'outside_span' AS issue FROM parsed_lines WHERE NOT __blank AND __date IS NOT NULL AND NOT (__date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31')
