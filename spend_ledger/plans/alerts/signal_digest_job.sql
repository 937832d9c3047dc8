WITH link_times AS (SELECT parent_account_id, sub_account_id, project_id, linked_at FROM link_ledger),
hits AS (
  SELECT 'alert_billing_started' AS signal_name,
         row_number() OVER (ORDER BY first_billed_month DESC NULLS LAST, sub_account_name NULLS FIRST,
                                     parent_account_id, sub_account_id, project_id) AS place,
         printf('sub_account_name: %s | project_id: %s | first_billed_month: %s | linked_date: %s',
                coalesce(sub_account_name, 'None'), project_id, coalesce(first_billed_month, 'None'),
                linked_date) AS line
  FROM (@alert_billing_started)
  UNION ALL
  SELECT 'alert_zero_cost',
         row_number() OVER (ORDER BY ever_billed, linked_at, sub_account_name NULLS FIRST,
                                     parent_account_id, sub_account_id, project_id),
         printf('sub_account_name: %s | project_id: %s | prev_month_cost: 0.00 | ever_billed: %s | linked_date: %s',
                coalesce(sub_account_name, 'None'), project_id, if(ever_billed, 'True', 'False'), linked_date)
  FROM (@alert_zero_cost) NATURAL JOIN link_times
  UNION ALL
  SELECT 'alert_never_billed',
         row_number() OVER (ORDER BY linked_at, sub_account_name NULLS FIRST,
                                     parent_account_id, sub_account_id, project_id),
         printf('sub_account_name: %s | project_id: %s | linked_date: %s',
                coalesce(sub_account_name, 'None'), project_id, linked_date)
  FROM (@alert_never_billed) NATURAL JOIN link_times
  UNION ALL
  SELECT 'alert_project_surge',
         row_number() OVER (ORDER BY growth_pct DESC, parent_account_id, sub_account_id, project_id),
         printf('sub_account_name: %s | project_id: %s | base_cost: %.2f | latest_cost: %.2f | growth_pct: %.2f',
                coalesce(sub_account_name, 'None'), project_id, base_cost, latest_cost, growth_pct)
  FROM (@alert_project_surge)
  UNION ALL
  SELECT 'alert_subscription_surge',
         row_number() OVER (ORDER BY growth_pct DESC, sub_account_id, service_name),
         printf('sub_account_id: %s | service_name: %s | base_cost: %.2f | latest_cost: %.2f | growth_pct: %.2f',
                sub_account_id, service_name, base_cost, latest_cost, growth_pct)
  FROM (@alert_subscription_surge))
SELECT signal_name, count(*) AS result_count, greatest(count(*) - 50, 0) AS overflow,
       string_agg(line, chr(10) ORDER BY place) FILTER (place <= 50) AS hit_lines
FROM hits GROUP BY signal_name
