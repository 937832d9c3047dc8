WITH schedule AS (SELECT run_at, 'daily' AS batch_type FROM listing_runs WHERE completed),
lines AS (SELECT * FROM (@cost_lines) WHERE false)
SELECT * FROM (@after_schedule)
