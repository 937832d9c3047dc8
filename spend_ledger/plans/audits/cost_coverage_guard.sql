WITH totals AS (@project_months),
months AS (SELECT invoice.month AS invoice_month FROM cost_export WHERE invoice.month IS NOT NULL
           UNION SELECT '202603'),
counts AS (
  SELECT invoice_month,
         (SELECT count(*) FROM link_ledger) AS link_count,
         (SELECT count(*) FROM totals WHERE invoice_month = months.invoice_month) AS cost_count,
         (SELECT count(*) FROM totals JOIN link_ledger USING (sub_account_id, project_id)
          WHERE invoice_month = months.invoice_month) AS matched_count
  FROM months)
SELECT *, link_count > 0 AND matched_count = 0 AS tripped FROM counts
