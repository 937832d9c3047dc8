WITH totals AS (SELECT * FROM (@project_months) WHERE invoice_month = '202511')
SELECT parent_account_id, sub_account_id, project_id, prev_month_cost AS stored_cost,
       coalesce(month_cost, 0)::DOUBLE AS export_cost,
       (coalesce(month_cost, 0) - prev_month_cost::DECIMAL(24, 6))::DOUBLE AS drift
FROM link_ledger LEFT JOIN totals USING (sub_account_id, project_id)
WHERE drift <> 0
