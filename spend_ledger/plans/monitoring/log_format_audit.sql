WITH checked AS (
  SELECT deployment_id, resource_name, copies, (severity <> '') IS TRUE AS has_severity,
         (message <> '') IS TRUE AS has_message,
         (run_id <> '') IS TRUE AS has_run_id, fields IS NOT NULL AS has_json,
         (json_type(fields, '$.batch_name') = 'VARCHAR' AND (fields ->> 'batch_name') <> '') IS TRUE AS has_batch_name
  FROM (@log_lines) WHERE monitored)
SELECT deployment_id, resource_name, count(*) AS line_count, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (NOT has_severity) AS no_severity, count(*) FILTER (NOT has_message) AS no_message,
       count(*) FILTER (NOT has_run_id) AS no_run_id, count(*) FILTER (NOT has_json) AS bad_json,
       count(*) FILTER (has_json AND NOT has_batch_name) AS no_batch_name,
       count(*) FILTER (has_severity AND has_message AND has_run_id AND has_batch_name) AS sound_lines
FROM checked GROUP BY deployment_id, resource_name
