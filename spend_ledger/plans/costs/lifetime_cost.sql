SELECT project_id, round(sum(cost), 2)::DOUBLE AS total_cost
FROM (@cost_lines) GROUP BY ALL HAVING sum(cost) > 0 ORDER BY total_cost DESC
