WITH lines AS (
  SELECT * REPLACE (coalesce(cost, 0) AS cost),
         timezone('Asia/Tokyo', export_time) > strptime(invoice_month, '%Y%m') + INTERVAL '1 month 4 days 3 hours'
           AS is_late
  FROM (@cost_lines) WHERE invoice_month IS NOT NULL)
SELECT invoice_month, sub_account_id, currency, sum(if(is_late, 0, cost))::DOUBLE AS closed_cost,
       sum(if(is_late, cost, 0))::DOUBLE AS late_cost, sum(cost)::DOUBLE AS restated_cost,
       count(*) FILTER (is_late) AS late_lines
FROM lines GROUP BY ALL HAVING late_lines > 0
