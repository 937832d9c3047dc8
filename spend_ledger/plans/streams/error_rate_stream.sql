WITH windows AS (
  SELECT deployment_id, resource_name, floor(epoch(ts) / 300) * 300 AS start, count(*) AS error_count
  FROM (@error_lines) GROUP BY ALL)
SELECT deployment_id, resource_name, to_timestamp(start) AS window_start, to_timestamp(start + 300) AS window_end,
       error_count, error_count / 300 AS errors_per_second
FROM windows
