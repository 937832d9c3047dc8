-- `stored` after the daily `batch`, which sees `visible_lines`. The including query defines all three.
WITH ledger AS (
  SELECT * REPLACE (
    billing_newly_started
      AND timezone('Asia/Tokyo', last_fetched_at)::DATE >= (SELECT timezone('Asia/Tokyo', run_at)::DATE FROM batch)
      AS billing_newly_started)
  FROM stored),
snapshot AS (SELECT * FROM (@snapshots) WHERE run_at = (SELECT run_at FROM batch)),
linked AS (SELECT * EXCLUDE (change_type) FROM (@reconciled))
SELECT * EXCLUDE (change_type) FROM (@with_billing)
