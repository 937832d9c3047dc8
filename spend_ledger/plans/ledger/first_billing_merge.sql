WITH linked AS (SELECT * FROM link_ledger),
batch AS (SELECT TIMESTAMPTZ '2026-02-07 17:00:00+00' AS run_at),
visible_lines AS (@cost_lines)
SELECT * FROM (@with_billing)
