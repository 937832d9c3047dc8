WITH held AS (SELECT project_id, sub_account_id, run_at FROM (@snapshots) WHERE project_id <> ''),
holders AS (SELECT project_id, run_at, list(sub_account_id) AS accounts FROM held GROUP BY ALL),
sightings AS (
  SELECT *, lag(run_at) OVER project AS previous_seen_at, lag(accounts) OVER project AS previous_accounts
  FROM holders WINDOW project AS (PARTITION BY project_id ORDER BY run_at))
SELECT project_id, run_at AS moved_at, sub_account_id AS to_account_id, list_min(previous_accounts) AS from_account_id,
       previous_seen_at, list_contains(accounts, list_min(previous_accounts)) AS still_in_old
FROM held JOIN sightings USING (project_id, run_at)
WHERE NOT list_contains(previous_accounts, sub_account_id)
