SELECT invoice_month, sub_account_id, service_name, count(*) AS line_count, sum(cost)::DOUBLE AS month_cost
FROM (@cost_lines)
WHERE coalesce(project_id, '') = '' AND invoice_month IS NOT NULL
GROUP BY ALL
