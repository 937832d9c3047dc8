SELECT log_id, deployment_id, ts, resource_name, severity, run_id,
       if(json_type(fields, '$.batch_name') = 'VARCHAR', fields ->> 'batch_name', NULL) AS batch_name
FROM (@log_lines) WHERE resource_type = 'job' AND message = 'run finished'
