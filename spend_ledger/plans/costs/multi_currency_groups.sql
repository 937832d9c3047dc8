SELECT invoice_month, sub_account_id, project_id, count(DISTINCT currency) AS currency_count,
       string_agg(DISTINCT currency, ',' ORDER BY currency) AS currencies
FROM (@cost_lines)
WHERE project_id <> '' AND invoice_month IS NOT NULL
GROUP BY ALL HAVING currency_count > 1
