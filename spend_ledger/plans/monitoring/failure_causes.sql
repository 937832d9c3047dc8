WITH causes AS (
  SELECT resource_name, if(json_type(fields, '$.error_type') = 'VARCHAR', fields ->> 'error_type', NULL) AS error_type,
         count(*) AS failures, count(DISTINCT deployment_id) AS deployments, min(ts) AS first_seen, max(ts) AS last_seen
  FROM (@log_lines) WHERE message = 'run aborted' GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY resource_name ORDER BY failures DESC))::INT AS cause_rank FROM causes
