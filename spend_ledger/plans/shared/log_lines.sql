-- Each log line once. `fields` is `json_fields` where that is a well-formed object.
SELECT *, CASE WHEN json_valid(json_fields) THEN if(json_type(json_fields) = 'OBJECT', json_fields, NULL) END AS fields,
       coalesce(resource_type || '/' || resource_name IN ('job/daily', 'job/monthly', 'service/alerts'), false)
         AS monitored
FROM (SELECT *, count(*) AS copies FROM job_logs GROUP BY ALL)
