WITH attempts AS (SELECT * FROM listing_runs ORDER BY run_at DESC LIMIT 3),
schedule AS (SELECT run_at, 'daily' AS batch_type FROM attempts WHERE completed),
lines AS (@cost_lines)
SELECT * FROM (@after_schedule)
