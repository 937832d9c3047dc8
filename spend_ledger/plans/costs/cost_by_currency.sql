SELECT project_id, sub_account_id, currency, round(sum(cost), 2)::DOUBLE AS month_cost
FROM (@cost_lines) WHERE invoice_month = '202601' GROUP BY ALL ORDER BY month_cost DESC NULLS LAST
