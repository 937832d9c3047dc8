WITH events AS (
  SELECT change_type, row_number() OVER (PARTITION BY change_type ORDER BY sub_account_id, project_id) AS place,
         printf('sub_account_id: %s | project_id: %s | status: %s', sub_account_id, project_id, status) AS line
  FROM (@link_change_feed) WHERE run_at = (SELECT max(run_at) FROM listing_runs WHERE completed))
SELECT change_type, if(change_type IN ('inserted', 'relinked'), '#deal-desk', '#customer-care') AS channel,
       count(*) AS result_count, greatest(count(*) - 50, 0) AS overflow,
       string_agg(line, chr(10) ORDER BY place) FILTER (place <= 50) AS hit_lines
FROM events GROUP BY change_type
