WITH months AS (SELECT sub_account_id, project_id, invoice_month, sum(cost) AS cost FROM (@cost_lines) GROUP BY ALL),
facts AS (
  SELECT sub_account_id, project_id, sum(cost)::DOUBLE AS lifetime_cost,
         max(invoice_month) FILTER (cost > 0) AS last_billed_month
  FROM months GROUP BY ALL)
SELECT link_ledger.*, lifetime_cost, last_billed_month
FROM link_ledger LEFT JOIN facts USING (sub_account_id, project_id)
