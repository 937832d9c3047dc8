WITH lines AS (
  SELECT deployment_id, timezone('Asia/Tokyo', ts)::DATE AS run_date, log_id, message
  FROM job_logs WHERE resource_type = 'job' AND resource_name = 'daily'),
expected AS (
  SELECT deployment_id,
         unnest(generate_series(min(run_date), (SELECT max(run_date) FROM lines), INTERVAL 1 DAY))::DATE AS run_date
  FROM lines GROUP BY deployment_id)
SELECT deployment_id, run_date,
       CASE WHEN bool_or(message = 'run aborted') THEN 'aborted'
            WHEN count(log_id) > 0 THEN 'unfinished' ELSE 'silent' END AS reason
FROM expected LEFT JOIN lines USING (deployment_id, run_date)
GROUP BY deployment_id, run_date HAVING count(*) FILTER (message = 'run finished') = 0
