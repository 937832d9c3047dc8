WITH paid AS (
  SELECT month_start, min(month_start) OVER (PARTITION BY sub_account_id, project_id) AS cohort
  FROM (@project_months) WHERE month_cost > 0),
last_exported AS (SELECT strptime(max(invoice.month), '%Y%m') FROM cost_export),
grid AS (
  SELECT cohort, count(*) AS cohort_size,
         unnest(generate_series(cohort, (FROM last_exported), INTERVAL 1 MONTH))::DATE AS month_start
  FROM paid WHERE paid.month_start = cohort GROUP BY cohort)
SELECT strftime(cohort, '%Y%m') AS cohort_month, date_diff('month', cohort, month_start)::INT AS months_since,
       cohort_size, count(paid.cohort) AS paying, paying / cohort_size AS retention
FROM grid LEFT JOIN paid USING (cohort, month_start) GROUP BY cohort, month_start, cohort_size
