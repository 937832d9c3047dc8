WITH posts AS (
  SELECT *, max(posted_at) FILTER (outcome = 'delivered') OVER (PARTITION BY deployment_id, channel)
              AS last_delivered_at
  FROM (@delivery_outcomes))
SELECT deployment_id, channel, last_delivered_at, min(posted_at) AS failing_since, count(*) AS failures,
       last(outcome ORDER BY posted_at, receipt_id) AS last_outcome
FROM posts WHERE posted_at > last_delivered_at OR last_delivered_at IS NULL GROUP BY ALL
