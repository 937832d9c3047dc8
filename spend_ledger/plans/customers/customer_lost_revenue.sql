WITH latest AS (SELECT * FROM (@snapshots) WHERE run_at = (SELECT max(run_at) FROM listing_runs WHERE completed)),
gone AS (
  SELECT sub_account_id, cost_currency, prev_month_cost::DECIMAL(24, 6) AS cost,
         project_id <> '' AND project_id IN (SELECT project_id FROM latest) AS moved
  FROM link_ledger ANTI JOIN latest USING (sub_account_id, project_id)
  WHERE status <> 'UNLINKED' AND parent_account_id = (@own_parent))
SELECT sub_account_id, cost_currency,
       count(*) FILTER (NOT moved) AS lost_links, coalesce(sum(cost) FILTER (NOT moved), 0)::DOUBLE AS lost_cost,
       count(*) FILTER (moved) AS moved_links, coalesce(sum(cost) FILTER (moved), 0)::DOUBLE AS moved_cost
FROM gone GROUP BY ALL
