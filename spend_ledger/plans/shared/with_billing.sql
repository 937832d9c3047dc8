-- `linked` after `visible_lines`, as of the one row of `batch`. The including query defines all three.
WITH billed AS (
  SELECT sub_account_id, project_id, min(invoice_month) AS first_month, sum(cost) > 0 AS pays
  FROM visible_lines GROUP BY ALL),
classified AS (
  SELECT linked.*, first_month, (SELECT run_at FROM batch) AS t,
         CASE WHEN pays AND NOT ever_billed THEN 'latched'
              WHEN pays AND first_month < first_billed_month THEN 'backdated'
              ELSE 'unchanged' END AS change_type
  FROM linked LEFT JOIN billed USING (sub_account_id, project_id))
SELECT * EXCLUDE (first_month, t) REPLACE (
         ever_billed OR change_type = 'latched' AS ever_billed,
         if(change_type = 'latched', status <> 'UNLINKED', billing_newly_started) AS billing_newly_started,
         if(change_type = 'unchanged', first_billed_month, first_month) AS first_billed_month,
         if(change_type = 'unchanged', updated_at, t) AS updated_at)
FROM classified
