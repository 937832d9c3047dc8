SELECT CASE WHEN sub_account_id IS NOT NULL THEN 'customer'
            WHEN parent_account_id IS NOT NULL THEN 'parent' ELSE 'all' END AS rollup_level,
       parent_account_id, sub_account_id, cost_currency, count(*) AS links,
       count(*) FILTER (status = 'ACTIVE') AS active_links, count(*) FILTER (ever_billed) AS billed_links,
       sum(prev_month_cost::DECIMAL(24, 6))::DOUBLE AS total_cost
FROM link_ledger GROUP BY cost_currency, ROLLUP (parent_account_id, sub_account_id)
