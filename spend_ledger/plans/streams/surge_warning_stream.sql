WITH running AS (
  SELECT DISTINCT sub_account_id, project_id, invoice_month, export_time,
         strftime(strptime(invoice_month, '%Y%m') - INTERVAL 1 MONTH, '%Y%m') AS month_before,
         sum(cost) OVER (PARTITION BY sub_account_id, project_id, invoice_month ORDER BY export_time) AS total
  FROM (@cost_lines) WHERE project_id <> '' AND invoice_month IS NOT NULL)
SELECT latest.sub_account_id, latest.project_id, latest.invoice_month, latest.export_time AS warned_at,
       base.total::DOUBLE AS base_cost, latest.total::DOUBLE AS latest_cost
FROM running AS latest
ASOF JOIN running AS base ON latest.sub_account_id = base.sub_account_id AND latest.project_id = base.project_id
                         AND latest.month_before = base.invoice_month AND latest.export_time >= base.export_time
WHERE base.total > 0 AND latest.total * 10 > base.total * 13
QUALIFY row_number() OVER (PARTITION BY latest.sub_account_id, latest.project_id, latest.invoice_month
                           ORDER BY warned_at) = 1
