WITH billed AS (
  SELECT sub_account_id, currency, strptime(invoice_month, '%Y%m') AS month, coalesce(sum(cost), 0) AS amount
  FROM (@cost_lines) WHERE invoice_month IS NOT NULL GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM billed),
every_month AS (
  SELECT sub_account_id, currency, months.month, sum(if(billed.month = months.month, amount, 0)) AS amount
  FROM billed, months GROUP BY ALL),
steps AS (
  SELECT *, lag(amount) OVER customer AS previous, amount - previous AS change,
         bool_or(amount > 0) OVER (customer ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS paid_earlier
  FROM every_month WINDOW customer AS (PARTITION BY sub_account_id, currency ORDER BY month)),
named AS (
  SELECT *, CASE WHEN previous > 0 AND amount > 0 THEN if(change > 0, 'expansion', 'contraction')
                 WHEN previous > 0 THEN 'lost'
                 WHEN amount > 0 THEN if(paid_earlier, 'returned', 'gained')
                 ELSE 'other_change' END AS movement
  FROM steps WHERE previous IS NOT NULL)
SELECT strftime(month, '%Y%m') AS invoice_month, currency, sum(previous)::DOUBLE AS opening,
       sum(if(movement = 'gained', change, 0))::DOUBLE AS gained,
       sum(if(movement = 'returned', change, 0))::DOUBLE AS returned,
       sum(if(movement = 'expansion', change, 0))::DOUBLE AS expansion,
       sum(if(movement = 'contraction', change, 0))::DOUBLE AS contraction,
       sum(if(movement = 'lost', change, 0))::DOUBLE AS lost,
       sum(if(movement = 'other_change', change, 0))::DOUBLE AS other_change,
       sum(amount)::DOUBLE AS closing,
       (sum(amount) FILTER (previous > 0))::DOUBLE / (sum(previous) FILTER (previous > 0))::DOUBLE AS net_retention
FROM named GROUP BY month, currency
