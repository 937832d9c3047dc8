WITH schedule AS (
  SELECT run_at, 'daily' AS batch_type FROM listing_runs WHERE completed
  UNION ALL VALUES (TIMESTAMPTZ '2026-01-04 18:00:00+00', 'monthly'),
                   (TIMESTAMPTZ '2026-02-04 18:00:00+00', 'monthly')),
lines AS (@cost_lines)
SELECT * FROM (@after_schedule)
