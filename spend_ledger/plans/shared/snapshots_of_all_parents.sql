-- Every link in every complete listing.
SELECT DISTINCT run_at, run_no,
       split_part(master_billing_account, '/', -1) AS parent_account_id,
       split_part(account_name, '/', -1) AS sub_account_id,
       nullif(display_name, '') AS sub_account_name,
       project_id, billing_enabled, is_open AS sub_account_open,
       CASE WHEN NOT billing_enabled THEN 'BILLING_DISABLED' WHEN is_open THEN 'ACTIVE' ELSE 'SUB_CLOSED' END AS status
FROM project_listings
JOIN account_listings USING (run_at, account_name)
JOIN (@completed_runs) USING (run_at)
WHERE master_billing_account <> ''
