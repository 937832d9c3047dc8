WITH totals AS (@project_months),
compared AS (
  SELECT later.invoice_month, later.sub_account_id, earlier.month_cost AS base, later.month_cost AS latest,
         unnest([30, 50, 100]) AS threshold_pct
  FROM totals AS later JOIN totals AS earlier USING (sub_account_id, project_id)
  WHERE earlier.month_start + INTERVAL 1 MONTH = later.month_start AND base > 0 AND latest IS NOT NULL),
classified AS (SELECT *, latest * 100 > base * (100 + threshold_pct) AS fires FROM compared)
SELECT invoice_month, threshold_pct, count(*) AS compared, count(*) FILTER (fires) AS surged,
       count(DISTINCT sub_account_id) FILTER (fires) AS accounts
FROM classified GROUP BY ALL
