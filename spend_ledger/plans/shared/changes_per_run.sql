-- Each run's links against those of the run before; the stored ledger is run 0.
WITH stored AS (SELECT 0 AS run_no, * FROM link_ledger WHERE parent_account_id = (@own_parent)),
known AS (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM (@snapshots)),
first_known AS (SELECT sub_account_id, project_id, min(run_no) AS first_run FROM known GROUP BY ALL),
present AS (
  SELECT run_no, sub_account_id, project_id, status, (sub_account_name, billing_enabled, sub_account_open) AS listed
  FROM known WHERE status <> 'UNLINKED'),
earlier AS (SELECT run_no + 1 AS run_no, sub_account_id, project_id, listed AS listed_before FROM present)
SELECT run_at, sub_account_id, project_id, coalesce(status, 'UNLINKED') AS status,
       CASE WHEN listed IS NULL THEN 'unlinked'
            WHEN listed_before IS NULL THEN if(first_run < run_no, 'relinked', 'inserted')
            WHEN listed IS DISTINCT FROM listed_before THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM present
FULL JOIN earlier USING (run_no, sub_account_id, project_id)
JOIN first_known USING (sub_account_id, project_id)
JOIN (@completed_runs) USING (run_no)
