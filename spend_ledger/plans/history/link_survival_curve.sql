WITH ages AS (
  SELECT ever_billed, status = 'UNLINKED' AND unlinked_at IS NOT NULL AS has_ended,
         greatest((epoch_us(if(has_ended, unlinked_at, last_fetched_at)) - epoch_us(linked_at)) // 86400000000, 0)
           AS age_days
  FROM link_ledger),
endings AS (SELECT ever_billed, age_days, count(*) AS ended FROM ages WHERE has_ended GROUP BY ALL),
risks AS (
  SELECT ever_billed, age_days,
         (SELECT count(*) FROM ages WHERE ever_billed = endings.ever_billed AND age_days >= endings.age_days)
           AS at_risk,
         ended
  FROM endings)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY ever_billed ORDER BY age_days) AS survival FROM risks
