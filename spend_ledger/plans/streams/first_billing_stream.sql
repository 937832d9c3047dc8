WITH running AS (
  SELECT sub_account_id, project_id, export_time, sum(cost) OVER so_far AS total,
         min(invoice_month) OVER so_far AS first_month
  FROM (@cost_lines) ANTI JOIN (FROM link_ledger WHERE ever_billed) USING (sub_account_id, project_id)
  WHERE project_id <> ''
  WINDOW so_far AS (PARTITION BY sub_account_id, project_id ORDER BY export_time))
SELECT sub_account_id, project_id, export_time AS detected_at, total::DOUBLE AS cost_at_detection,
       first_month AS first_billed_month,
       EXISTS (FROM link_ledger
               WHERE status <> 'UNLINKED' AND sub_account_id = running.sub_account_id
                 AND project_id = running.project_id) AS notify
FROM running WHERE total > 0
QUALIFY row_number() OVER (PARTITION BY sub_account_id, project_id ORDER BY export_time) = 1
