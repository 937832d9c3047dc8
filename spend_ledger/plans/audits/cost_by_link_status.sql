WITH used AS (
  SELECT line.*, run.run_at
  FROM (@cost_lines) AS line ASOF LEFT JOIN (@completed_runs) AS run ON usage_start_time >= run_at
  WHERE project_id <> '')
SELECT sub_account_id, if(run_at IS NULL, 'UNKNOWN', coalesce(status, 'NOT_LISTED')) AS status_at_use, currency,
       count(*) AS line_count, coalesce(sum(cost), 0)::DOUBLE AS total_cost
FROM used LEFT JOIN (@snapshots) USING (run_at, sub_account_id, project_id) GROUP BY ALL
