SELECT parent_account_id, sub_account_id, sub_account_name, project_id, prev_month_cost, ever_billed,
       timezone('Asia/Tokyo', linked_at)::DATE::VARCHAR AS linked_date
FROM link_ledger WHERE status = 'ACTIVE' AND prev_month_cost = 0
