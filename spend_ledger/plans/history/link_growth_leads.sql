WITH snapshots AS (@snapshots),
earliest AS (SELECT sub_account_id, project_id, true AS was_listed FROM snapshots WHERE run_no = 1),
latest AS (SELECT * FROM snapshots WHERE run_at = (SELECT max(run_at) FROM listing_runs WHERE completed)),
growth AS (
  SELECT sub_account_id, max(sub_account_name) AS sub_account_name, count(was_listed) AS links_before,
         count(run_at) AS links_now, count(*) FILTER (was_listed IS NULL) AS added_links,
         links_now - links_before AS net_gain
  FROM earliest FULL JOIN latest USING (sub_account_id, project_id) GROUP BY sub_account_id)
SELECT (row_number() OVER (ORDER BY net_gain DESC, sub_account_id))::INT AS lead_rank, *
FROM growth WHERE net_gain > 0 QUALIFY lead_rank <= 50
