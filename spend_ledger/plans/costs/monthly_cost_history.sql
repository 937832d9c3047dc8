SELECT invoice_month, sub_account_id, project_id, sum(cost)::DOUBLE AS month_cost,
       min(currency) AS cost_currency, count(DISTINCT currency) AS currency_count
FROM (@cost_lines)
WHERE project_id <> '' AND invoice_month IS NOT NULL
GROUP BY ALL HAVING count(cost) > 0
