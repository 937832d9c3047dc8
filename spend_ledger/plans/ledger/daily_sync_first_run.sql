WITH stored AS (SELECT * FROM link_ledger WHERE false),
batch AS (SELECT min(run_at) AS run_at FROM listing_runs WHERE completed),
visible_lines AS (SELECT * FROM (@cost_lines) WHERE export_time <= (SELECT run_at FROM batch))
SELECT * REPLACE (false AS billing_newly_started) FROM (@after_daily_batch)
