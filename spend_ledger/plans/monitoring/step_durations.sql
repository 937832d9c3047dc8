WITH timed AS (
  SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY deployment_id, run_id ORDER BY line_no))) // 1000 AS ms
  FROM (@run_log_trace)),
steps AS (
  SELECT timezone('Asia/Tokyo', ts)::DATE AS log_date, operation, count(*) AS step_count,
         list(ms ORDER BY ms) AS durations
  FROM timed WHERE message = 'step finished' AND ms IS NOT NULL AND operation IS NOT NULL GROUP BY ALL)
SELECT log_date, operation, step_count, durations[(step_count + 1) // 2] AS median_ms,
       durations[(95 * step_count + 99) // 100] AS p95_ms, durations[step_count] AS max_ms
FROM steps
