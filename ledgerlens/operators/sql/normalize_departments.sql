,
led AS (SELECT department AS raw_department, count(*) AS n FROM expense_lines GROUP BY 1),
bud AS (SELECT department AS raw_department, count(*) AS n FROM budget_plan GROUP BY 1)
SELECT d.raw AS raw_department, d.canonical AS department,
       coalesce(l.n, 0)::BIGINT AS ledger_rows, coalesce(b.n, 0)::BIGINT AS budget_rows
FROM dept_map d
LEFT JOIN led l ON d.raw IS NOT DISTINCT FROM l.raw_department
LEFT JOIN bud b ON d.raw IS NOT DISTINCT FROM b.raw_department
