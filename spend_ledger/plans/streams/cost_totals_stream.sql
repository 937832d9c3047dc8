SELECT sub_account_id, project_id, invoice_month, sum(cost)::DOUBLE AS month_cost, count(*) AS line_count,
       min(currency) AS cost_currency, max(export_time) AS last_export_time
FROM (@cost_lines) WHERE project_id <> '' AND invoice_month IS NOT NULL GROUP BY ALL
