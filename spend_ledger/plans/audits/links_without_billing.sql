SELECT parent_account_id, sub_account_id, project_id, status, ever_billed
FROM link_ledger ANTI JOIN (@lifetime_cost) USING (project_id)
