-- The complete listings, numbered in time order.
SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_no FROM listing_runs WHERE completed
