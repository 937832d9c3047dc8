SELECT parent_account_id, sub_account_id, sub_account_name, project_id,
       timezone('Asia/Tokyo', linked_at)::DATE::VARCHAR AS linked_date
FROM link_ledger WHERE status = 'ACTIVE' AND NOT ever_billed
