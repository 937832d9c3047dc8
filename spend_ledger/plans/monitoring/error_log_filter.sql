SELECT log_id, deployment_id, ts, resource_name, severity, message, run_id,
       if(json_type(fields, '$.error_type') = 'VARCHAR', fields ->> 'error_type', NULL) AS error_type,
       if(json_type(fields, '$.error_detail') = 'VARCHAR', fields ->> 'error_detail', NULL) AS error_detail
FROM (@error_lines)
