-- The export, flat and with exact amounts.
SELECT billing_account_id AS sub_account_id, project.id AS project_id, service.description AS service_name,
       invoice.month AS invoice_month, cost::DECIMAL(24, 6) AS cost, currency, usage_start_time, export_time
FROM cost_export
