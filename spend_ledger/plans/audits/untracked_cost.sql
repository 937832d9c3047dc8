WITH spend AS (
  SELECT sub_account_id, project_id, currency, coalesce(sum(cost), 0)::DOUBLE AS total_cost, count(*) AS line_count,
         min(invoice_month) AS first_month, max(invoice_month) AS last_month
  FROM (@cost_lines) ANTI JOIN link_ledger USING (sub_account_id, project_id)
  WHERE project_id <> '' GROUP BY ALL)
SELECT *, CASE WHEN project_id IN (SELECT project_id FROM link_ledger) THEN 'other_account'
               WHEN sub_account_id NOT IN (SELECT sub_account_id FROM link_ledger) THEN 'unknown_account'
               ELSE 'unknown_project' END AS reason
FROM spend
