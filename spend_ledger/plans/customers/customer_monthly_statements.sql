WITH names AS (
  SELECT account_name, nullif(arg_max_null(display_name, run_at), '') AS sub_account_name
  FROM account_listings JOIN (@completed_runs) USING (run_at) GROUP BY ALL),
months AS (
  SELECT sub_account_id, invoice_month, currency, count(DISTINCT project_id) FILTER (project_id <> '') AS projects,
         coalesce(sum(cost) FILTER (project_id <> ''), 0) AS for_projects, coalesce(sum(cost), 0) AS total
  FROM (@cost_lines) WHERE invoice_month IS NOT NULL GROUP BY ALL)
SELECT sub_account_id, invoice_month, currency, sub_account_name, projects, for_projects::DOUBLE AS project_cost,
       (total - for_projects)::DOUBLE AS other_cost, total::DOUBLE AS total_cost,
       (sum(total) OVER (PARTITION BY sub_account_id, currency, invoice_month[:4] ORDER BY invoice_month))::DOUBLE
         AS year_to_date
FROM months LEFT JOIN names ON account_name = 'billingAccounts/' || sub_account_id
