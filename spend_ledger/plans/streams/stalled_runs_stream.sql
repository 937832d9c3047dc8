WITH lines AS (SELECT * FROM (@log_lines) WHERE monitored AND run_id IS NOT NULL),
starts AS (
  SELECT deployment_id, resource_name, run_id, min(ts) AS started_at,
         started_at + to_seconds(if(resource_name = 'alerts', 120, 600)) AS deadline
  FROM lines WHERE message = 'run started' GROUP BY deployment_id, resource_name, run_id)
SELECT starts.*, min(ts) FILTER (message IN ('run finished', 'run aborted') AND ts >= started_at) AS ended_at
FROM starts JOIN lines USING (deployment_id, resource_name, run_id)
WHERE deadline < (SELECT max(ts) FROM job_logs)
GROUP BY deployment_id, resource_name, run_id, started_at, deadline HAVING ended_at IS NULL OR ended_at > deadline
