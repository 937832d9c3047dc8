SELECT timezone('UTC', usage_start_time)::DATE AS usage_date, count(*) AS row_count
FROM cost_export WHERE usage_date >= DATE '2026-01-31' GROUP BY ALL ORDER BY usage_date DESC
