WITH latest AS (SELECT * FROM (@snapshots) WHERE run_at = (SELECT max(run_at) FROM listing_runs WHERE completed))
SELECT sub_account_id, project_id, sub_account_open, valid_from AS disabled_since, run_count,
       (epoch_us(run_at) - epoch_us(valid_from)) // 86400000000 AS disabled_days
FROM (@link_status_history) JOIN latest USING (sub_account_id, project_id)
WHERE valid_to IS NULL AND NOT billing_enabled AND disabled_days >= 14
