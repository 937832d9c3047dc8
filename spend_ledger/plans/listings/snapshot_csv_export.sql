SELECT parent_account_id, sub_account_id, sub_account_name, sub_account_open, project_id, billing_enabled
FROM (@snapshots)
WHERE project_id <> '' AND run_at = (SELECT max(run_at) FROM listing_runs WHERE completed)
