WITH ledger AS (SELECT * FROM link_ledger),
batch AS (SELECT max(run_at) AS run_at FROM listing_runs WHERE completed),
snapshot AS (SELECT * FROM (@snapshots) WHERE run_at = (SELECT run_at FROM batch))
SELECT * FROM (@reconciled)
