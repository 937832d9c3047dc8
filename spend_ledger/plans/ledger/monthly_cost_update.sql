WITH stored AS (SELECT * FROM link_ledger),
batch AS (SELECT TIMESTAMPTZ '2026-02-04 18:00:00+00' AS run_at),
visible_lines AS (@cost_lines)
SELECT * FROM (@after_monthly_batch)
