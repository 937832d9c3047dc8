SELECT parent_account_id, sub_account_id, sub_account_name, project_id, first_billed_month,
       timezone('Asia/Tokyo', linked_at)::DATE::VARCHAR AS linked_date
FROM link_ledger WHERE billing_newly_started
