
SELECT
    (SELECT count(*) FROM expense_lines)::BIGINT AS raw_rows,
    (SELECT count_if(__blank) FROM parsed_lines)::BIGINT AS blank_rows,
    (SELECT count_if(NOT __blank AND __date IS NULL) FROM parsed_lines)::BIGINT AS unparseable_dates,
    ((SELECT count(*) FROM nonblank) - (SELECT count(*) FROM kept))::BIGINT AS duplicate_rows,
    (SELECT count_if(is_anomaly) FROM typed)::BIGINT AS anomalies,
    (SELECT count_if(is_refund) FROM typed)::BIGINT AS refunds,
    (SELECT count_if(amount IS NULL) FROM typed)::BIGINT AS null_amounts,
    (SELECT count_if(vendor IS NULL OR vendor = '') FROM typed)::BIGINT AS missing_vendors,
    (SELECT count(*) FROM clean)::BIGINT AS clean_rows,
    ((SELECT count(*) FROM expense_lines) - (SELECT count(*) FROM clean))::BIGINT AS removed_rows,
    (SELECT count(*) FROM budget_plan)::BIGINT AS budget_raw_rows,
    (SELECT count(*) FROM clean_budget)::BIGINT AS budget_clean_rows
