WITH steps AS (
  SELECT *, status <> 'UNLINKED' AS listed, lag(status <> 'UNLINKED') OVER link AS listed_before,
         (sub_account_name, billing_enabled, sub_account_open)
           IS DISTINCT FROM lag((sub_account_name, billing_enabled, sub_account_open)) OVER link AS changed
  FROM (@statuses_per_run)
  WINDOW link AS (PARTITION BY sub_account_id, project_id ORDER BY run_no))
SELECT max(parent_account_id) AS parent_account_id, sub_account_id,
       arg_max_null(sub_account_name, run_no) FILTER (listed) AS sub_account_name,
       project_id,
       arg_max(billing_enabled, run_no) FILTER (listed) AS billing_enabled,
       arg_max(sub_account_open, run_no) FILTER (listed) AS sub_account_open,
       arg_max(status, run_no) AS status,
       min(run_at) AS linked_at,
       if(arg_max(listed, run_no), NULL, max(run_at) FILTER (listed_before AND NOT listed)) AS unlinked_at,
       max(run_at) FILTER (listed AND NOT listed_before) AS relinked_at,
       1 + count(*) FILTER (listed AND NOT listed_before) AS link_count,
       max(run_at) FILTER (listed) AS last_fetched_at,
       max(run_at) FILTER (changed) AS updated_at
FROM steps GROUP BY sub_account_id, project_id
