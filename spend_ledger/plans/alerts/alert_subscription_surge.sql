WITH pairs AS (
  SELECT sub_account_id, service_name,
         sum(cost) FILTER (invoice_month = '202512') AS base, sum(cost) FILTER (invoice_month = '202601') AS latest
  FROM (@cost_lines) WHERE coalesce(project_id, '') = '' AND service_name IS NOT NULL GROUP BY ALL)
SELECT * FROM (@surging_pairs)
