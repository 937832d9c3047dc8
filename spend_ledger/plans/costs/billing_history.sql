WITH months AS (SELECT sub_account_id, project_id, invoice_month, sum(cost) AS cost FROM (@cost_lines) GROUP BY ALL)
SELECT sub_account_id, project_id, sum(cost)::DOUBLE AS net_cost, min(invoice_month) AS first_billed_month,
       min(invoice_month) FILTER (cost > 0) AS first_positive_month
FROM months GROUP BY ALL HAVING sum(cost) > 0
