WITH pairs AS (
  SELECT sub_account_id, project_id,
         sum(cost) FILTER (invoice_month = '202512') AS base, sum(cost) FILTER (invoice_month = '202601') AS latest
  FROM (@cost_lines) GROUP BY ALL)
SELECT parent_account_id, sub_account_id, sub_account_name, project_id, base_cost, latest_cost, growth_pct
FROM (@surging_pairs) JOIN link_ledger USING (sub_account_id, project_id)
WHERE status = 'ACTIVE'
