WITH weeks AS (
  SELECT sub_account_id, currency, date_trunc('week', timezone('Asia/Tokyo', usage_start_time))::DATE AS week_start,
         count(DISTINCT project_id) AS projects, count(DISTINCT service_name) AS services,
         coalesce(sum(cost), 0) AS cost
  FROM (@cost_lines) WHERE project_id <> '' AND usage_start_time IS NOT NULL GROUP BY ALL)
SELECT this.* EXCLUDE (cost), this.cost::DOUBLE AS week_cost,
       (sum(other.cost) FILTER (this.week_start - other.week_start = 7))::DOUBLE AS previous_cost,
       sum(other.cost)::DOUBLE AS four_week_cost
FROM weeks AS this
JOIN weeks AS other ON this.sub_account_id = other.sub_account_id AND this.currency IS NOT DISTINCT FROM other.currency
                   AND this.week_start - other.week_start BETWEEN 0 AND 21
GROUP BY ALL
