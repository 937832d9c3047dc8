WITH stored AS (SELECT * FROM link_ledger),
batch AS (SELECT max(run_at) AS run_at FROM listing_runs WHERE completed),
visible_lines AS (@cost_lines)
SELECT * FROM (@after_daily_batch)
