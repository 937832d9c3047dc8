SELECT billing_account_id AS sub_account_id, project.id AS project_id, service.description AS service_name,
       invoice.month AS invoice_month, cost, currency, usage_start_time, export_time,
       coalesce(project.id <> '', false) AS attributed
FROM cost_export
