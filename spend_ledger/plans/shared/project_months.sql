-- Each project's total per invoice month; `month_start` is that month as a date.
SELECT sub_account_id, project_id, invoice_month, strptime(invoice_month, '%Y%m')::DATE AS month_start,
       sum(cost) AS month_cost
FROM (@cost_lines)
WHERE project_id <> '' AND invoice_month IS NOT NULL
GROUP BY ALL
