WITH ledger AS (SELECT * FROM link_ledger),
batch AS (SELECT max(run_at) AS run_at FROM listing_runs WHERE completed),
snapshot AS (SELECT * FROM (@snapshots_of_all_parents) WHERE run_at = (SELECT run_at FROM batch)),
listed_parents AS (
  SELECT split_part(master_billing_account, '/', -1) FROM account_listings JOIN batch USING (run_at)
  WHERE master_billing_account <> ''),
changes AS (
  SELECT parent_account_id, if(parent_account_id IN (FROM listed_parents), change_type, 'unchanged') AS change_type
  FROM (@reconciled))
SELECT parent_account_id, count(*) AS ledger_rows,
       count(*) FILTER (change_type = 'inserted') AS inserted,
       count(*) FILTER (change_type = 'relinked') AS relinked,
       count(*) FILTER (change_type = 'updated') AS updated,
       count(*) FILTER (change_type = 'unlinked') AS unlinked,
       count(*) FILTER (change_type = 'unchanged') AS unchanged
FROM changes GROUP BY ALL
