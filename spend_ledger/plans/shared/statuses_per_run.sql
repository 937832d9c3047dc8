-- Each link at every complete run since it first appeared, listed or not.
WITH snapshots AS (@snapshots),
links AS (SELECT sub_account_id, project_id, min(run_no) AS first_run FROM snapshots GROUP BY ALL),
grid AS (SELECT sub_account_id, project_id, run_no, run_at FROM links JOIN (@completed_runs) ON run_no >= first_run)
SELECT * REPLACE (coalesce(status, 'UNLINKED') AS status)
FROM grid LEFT JOIN snapshots USING (sub_account_id, project_id, run_no, run_at)
