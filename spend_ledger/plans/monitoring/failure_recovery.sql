WITH lines AS (SELECT * FROM (@log_lines) WHERE monitored AND resource_type = 'job'),
failures AS (
  SELECT log_id, deployment_id, resource_name, run_id, ts AS failed_at,
         (SELECT min(ts) FROM lines
          WHERE message = 'run finished' AND deployment_id = failure.deployment_id
            AND resource_name = failure.resource_name AND ts > failure.ts) AS recovered_at
  FROM lines AS failure WHERE message = 'run aborted')
SELECT *, (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000000 AS recovery_seconds FROM failures
