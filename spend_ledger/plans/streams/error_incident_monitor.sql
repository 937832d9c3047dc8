WITH gaps AS (
  SELECT *, epoch(window_start)
            - epoch(lag(window_start) OVER (PARTITION BY deployment_id, resource_name ORDER BY window_start)) AS gap
  FROM (@error_rate_stream)),
numbered AS (
  SELECT *, count(*) FILTER (gap > 86400) OVER (PARTITION BY deployment_id, resource_name ORDER BY window_start)
              AS incident
  FROM gaps)
SELECT deployment_id, resource_name, min(window_start) AS opened_at,
       to_timestamp(epoch(max(window_end)) + 86400) AS closes_at,
       count(*) AS window_count, sum(error_count)::BIGINT AS error_count
FROM numbered GROUP BY deployment_id, resource_name, incident
