SELECT run_at, split_part(master_billing_account, '/', -1) AS parent_account_id,
       split_part(account_name, '/', -1) AS sub_account_id, nullif(display_name, '') AS sub_account_name,
       is_open AS sub_account_open, count(DISTINCT project_id) AS project_count
FROM (SELECT DISTINCT * FROM account_listings)
JOIN (@completed_runs) USING (run_at)
LEFT JOIN project_listings USING (run_at, account_name)
WHERE master_billing_account = 'billingAccounts/' || (@own_parent)
GROUP BY ALL
