WITH services AS (
  SELECT sub_account_id, project_id, service_name,
         coalesce(sum(cost) FILTER (invoice_month = '202512'), 0) AS base,
         coalesce(sum(cost) FILTER (invoice_month = '202601'), 0) AS latest
  FROM (@cost_lines) WHERE project_id <> '' GROUP BY ALL),
surges AS (
  SELECT sub_account_id, project_id, sum(latest - base) AS rise
  FROM services GROUP BY ALL HAVING sum(base) > 0 AND sum(latest) * 10 > sum(base) * 13)
SELECT sub_account_id, project_id,
       (row_number() OVER (PARTITION BY sub_account_id, project_id
                           ORDER BY latest - base DESC, service_name NULLS LAST))::INT AS driver_rank,
       service_name, base::DOUBLE AS base_cost, latest::DOUBLE AS latest_cost, (latest - base)::DOUBLE AS increase,
       increase / rise::DOUBLE AS increase_share
FROM services JOIN surges USING (sub_account_id, project_id)
WHERE latest > base QUALIFY driver_rank <= 3
