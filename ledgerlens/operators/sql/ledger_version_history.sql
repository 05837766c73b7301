-- uses: merged
,
landed AS (
    SELECT DISTINCT ON (txn_id, received_at) txn_id, received_at, __date AS txn_date, d.canonical AS department, category, vendor, __amount AS amount, status
    FROM m_parsed_lines r LEFT JOIN m_dept_map d ON r.department IS NOT DISTINCT FROM d.raw
    WHERE NOT __blank
    ORDER BY txn_id, received_at, __date NULLS LAST, d.canonical NULLS LAST, category NULLS LAST, vendor NULLS LAST, __amount NULLS LAST, status NULLS LAST),
marked AS (
    SELECT *, row(txn_date, department, category, vendor, amount, status) AS now,
        lag(row(txn_date, department, category, vendor, amount, status)) OVER w AS before, row_number() OVER w AS nth
    FROM landed WINDOW w AS (PARTITION BY txn_id ORDER BY received_at))
SELECT txn_id, (row_number() OVER w)::INTEGER AS version, txn_date, department, category, vendor, amount, status,
    received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM marked WHERE nth = 1 OR now IS DISTINCT FROM before
WINDOW w AS (PARTITION BY txn_id ORDER BY received_at)
