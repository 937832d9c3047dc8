-- `stored` after the monthly `batch`, which sees `visible_lines`. The including query defines all three.
WITH totals AS (
  SELECT sub_account_id, project_id, sum(cost)::DOUBLE AS total, min(currency) AS currency
  FROM visible_lines
  WHERE project_id <> ''
    AND invoice_month = (SELECT strftime(timezone('UTC', run_at) - INTERVAL 1 MONTH, '%Y%m') FROM batch)
  GROUP BY ALL),
priced AS (
  SELECT stored.*, coalesce(total, 0) AS total, currency,
         count(total) OVER () > 0 AND NOT EXISTS (FROM totals WHERE totals.total IS NULL) AS accepted
  FROM stored LEFT JOIN totals USING (sub_account_id, project_id))
SELECT * EXCLUDE (total, currency, accepted) REPLACE (
         if(accepted, total, prev_month_cost) AS prev_month_cost,
         if(accepted, currency, cost_currency) AS cost_currency,
         if(accepted AND (total, currency) IS DISTINCT FROM (prev_month_cost, cost_currency),
            (SELECT run_at FROM batch), updated_at) AS updated_at)
FROM priced
