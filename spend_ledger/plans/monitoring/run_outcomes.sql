SELECT deployment_id, run_id, min(resource_name) AS resource_name,
       min(ts) FILTER (message = 'run started') AS started_at,
       max(ts) FILTER (message IN ('run finished', 'run aborted')) AS ended_at,
       floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000)::BIGINT AS duration_ms,
       CASE WHEN bool_or(message = 'run aborted') THEN 'failed'
            WHEN ended_at IS NULL THEN 'unfinished' ELSE 'succeeded' END AS outcome,
       count(*) FILTER (message = 'step finished') AS steps_done, count(*) FILTER (severity = 'WARNING') AS warnings
FROM (@log_lines) WHERE run_id IS NOT NULL GROUP BY deployment_id, run_id
