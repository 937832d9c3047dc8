SELECT log_id, deployment_id, run_id, (row_number() OVER (run ORDER BY ts, log_id))::INT AS line_no, ts,
       (epoch_us(ts) - epoch_us(min(ts) OVER run)) // 1000 AS elapsed_ms, severity, message,
       if(json_type(fields, '$.operation') = 'VARCHAR', fields ->> 'operation', NULL) AS operation,
       count(*) FILTER (message = 'run finished') OVER run > 0 AS run_finished
FROM (@log_lines) WHERE run_id IS NOT NULL
WINDOW run AS (PARTITION BY deployment_id, run_id)
