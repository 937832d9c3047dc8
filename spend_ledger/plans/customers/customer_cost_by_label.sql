WITH lines AS (
  SELECT *, list_distinct([label FOR label IN labels IF label.key IS NOT NULL]) AS named
  FROM cost_export WHERE invoice.month = '202601'),
labelled AS (SELECT *, unnest(if(len(named) > 0, named, [NULL])) AS label FROM lines)
SELECT billing_account_id AS sub_account_id, label.key AS label_key, label.value AS label_value, currency,
       count(*) AS line_count, coalesce(sum(cost::DECIMAL(24, 6)), 0)::DOUBLE AS month_cost
FROM labelled GROUP BY ALL
