WITH listed AS (SELECT DISTINCT * FROM account_listings SEMI JOIN (@completed_runs) USING (run_at)),
closed AS (
  SELECT split_part(account_name, '/', -1) AS sub_account_id, min(run_at) AS closed_since
  FROM listed AS this
  WHERE NOT EXISTS (FROM listed WHERE account_name = this.account_name AND is_open AND run_at >= this.run_at)
    AND account_name IN (
      SELECT account_name FROM listed
      WHERE master_billing_account = 'billingAccounts/' || (@own_parent)
        AND run_at = (SELECT max(run_at) FROM listing_runs WHERE completed))
  GROUP BY ALL)
SELECT sub_account_id, currency, closed_since,
       coalesce(sum(cost) FILTER (invoice_month >= '202601'), 0)::DOUBLE AS recent_cost,
       coalesce(sum(cost) FILTER (usage_start_time >= closed_since), 0)::DOUBLE AS cost_after_close
FROM closed LEFT JOIN (@cost_lines) USING (sub_account_id) GROUP BY ALL
