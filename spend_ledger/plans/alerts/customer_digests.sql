WITH hits AS (
  SELECT parent_account_id, sub_account_id,
         row_number() OVER (PARTITION BY parent_account_id, sub_account_id
                            ORDER BY prev_month_cost DESC NULLS LAST, project_id) AS place,
         printf('project_id: %s | status: %s | prev_month_cost: %s | cost_currency: %s', project_id, status,
                coalesce(round(prev_month_cost::DECIMAL(24, 6), 2)::VARCHAR, 'None'),
                coalesce(cost_currency, 'None')) AS line
  FROM link_ledger WHERE status <> 'UNLINKED')
SELECT parent_account_id, sub_account_id, count(*) AS result_count, greatest(count(*) - 50, 0) AS overflow,
       string_agg(line, chr(10) ORDER BY place) FILTER (place <= 50) AS hit_lines
FROM hits GROUP BY parent_account_id, sub_account_id
