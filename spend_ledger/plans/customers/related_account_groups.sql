WITH RECURSIVE held AS (
  SELECT sub_account_id, project_id FROM link_ledger WHERE project_id <> ''
  UNION
  SELECT split_part(account_name, '/', -1), project_id FROM project_listings JOIN listing_runs USING (run_at)
  WHERE completed AND project_id <> ''),
related AS (
  SELECT DISTINCT one.sub_account_id, other.sub_account_id AS other_id
  FROM held AS one JOIN held AS other USING (project_id)),
reached AS (
  SELECT sub_account_id, sub_account_id AS origin FROM held
  UNION
  SELECT other_id, origin FROM reached JOIN related USING (sub_account_id) WHERE origin < other_id),
members AS (SELECT sub_account_id, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
  SELECT group_id, count(DISTINCT sub_account_id) AS group_accounts, count(DISTINCT project_id) AS group_projects
  FROM members JOIN held USING (sub_account_id) GROUP BY ALL)
SELECT sub_account_id, group_id, group_accounts, group_projects FROM members JOIN sizes USING (group_id)
