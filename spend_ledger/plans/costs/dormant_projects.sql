WITH last_paid AS (
  SELECT * FROM (@project_months) WHERE month_cost > 0 AND invoice_month <= '202601'
  QUALIFY row_number() OVER (PARTITION BY sub_account_id, project_id ORDER BY invoice_month DESC) = 1)
SELECT parent_account_id, sub_account_id, project_id, sub_account_name, invoice_month AS last_paid_month,
       month_cost::DOUBLE AS last_paid_cost, date_diff('month', month_start, DATE '2026-01-01')::INT AS idle_months
FROM link_ledger JOIN last_paid USING (sub_account_id, project_id)
WHERE status = 'ACTIVE' AND idle_months >= 3
