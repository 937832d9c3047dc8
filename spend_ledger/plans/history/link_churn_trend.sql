WITH events AS (
  SELECT parent_account_id, date_trunc('month', timezone('Asia/Tokyo', linked_at)) AS event_month, 1 AS change
  FROM link_ledger
  UNION ALL
  SELECT parent_account_id, date_trunc('month', timezone('Asia/Tokyo', unlinked_at)), -1 FROM link_ledger
  WHERE status = 'UNLINKED' AND unlinked_at IS NOT NULL),
months AS (
  SELECT parent_account_id, unnest(generate_series(min(event_month), max(event_month), INTERVAL 1 MONTH)) AS shown
  FROM events GROUP BY parent_account_id)
SELECT parent_account_id, strftime(shown, '%Y%m') AS report_month,
       coalesce(sum(change) FILTER (event_month < shown), 0)::BIGINT AS opening_links,
       count(*) FILTER (event_month = shown AND change = 1) AS gained,
       count(*) FILTER (event_month = shown AND change = -1) AS lost,
       opening_links + gained - lost AS closing_links,
       if(opening_links > 0, lost / opening_links, NULL) AS churn_rate
FROM months JOIN events USING (parent_account_id) GROUP BY parent_account_id, shown
