,
per_file AS (
    SELECT source_file, count(*) AS rows, count_if(__blank) AS blank_ids,
           count_if(NOT __blank AND __date IS NULL) AS bad_dates,
           count_if(NOT __blank AND __amount IS NULL) AS bad_amounts,
           min(received_at) AS first_received, max(received_at) AS last_received,
           sum(CASE WHEN NOT __blank THEN __amount END)::DECIMAL(38,3) AS parsed_total
    FROM parsed_lines GROUP BY source_file),
distinct_rows AS (
    SELECT source_file, count(*) AS n FROM (
        SELECT DISTINCT txn_id, txn_date, department, category, vendor, amount, status, memo, source_file, received_at
        FROM expense_lines) GROUP BY source_file)
SELECT p.source_file, p.rows::BIGINT AS rows, p.blank_ids::BIGINT AS blank_ids, p.bad_dates::BIGINT AS bad_dates,
       p.bad_amounts::BIGINT AS bad_amounts, (p.rows - d.n)::BIGINT AS exact_copies,
       p.first_received, p.last_received, p.parsed_total
FROM per_file p JOIN distinct_rows d ON p.source_file = d.source_file
