SELECT 'link_ledger' AS source_name, max(last_fetched_at) AS latest_at, count(*) AS row_count FROM link_ledger
UNION ALL
SELECT 'cost_export', max(export_time), count(*) FROM cost_export
