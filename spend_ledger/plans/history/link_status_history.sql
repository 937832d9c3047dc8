WITH islands AS (
  SELECT *, run_no - row_number() OVER (PARTITION BY sub_account_id, project_id, status ORDER BY run_no) AS island
  FROM (@statuses_per_run)),
stretches AS (
  SELECT sub_account_id, project_id, status, island, min(run_at) AS valid_from, count(*) AS run_count
  FROM islands GROUP BY ALL)
SELECT sub_account_id, project_id, valid_from,
       lead(valid_from) OVER (PARTITION BY sub_account_id, project_id ORDER BY valid_from) AS valid_to,
       status, run_count
FROM stretches
