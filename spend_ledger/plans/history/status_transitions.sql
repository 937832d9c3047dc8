WITH steps AS (
  SELECT sub_account_id, project_id, status AS from_status,
         lead(status) OVER (PARTITION BY sub_account_id, project_id ORDER BY run_no) AS to_status
  FROM (@statuses_per_run))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT (sub_account_id, project_id)) AS links,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM steps WHERE to_status IS NOT NULL GROUP BY from_status, to_status
