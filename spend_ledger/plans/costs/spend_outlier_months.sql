-- Amounts are in quarters of a millionth, so that both medians are whole numbers.
WITH totals AS (
  SELECT sub_account_id, project_id, invoice_month, (coalesce(month_cost, 0) * 4000000)::BIGINT AS amount
  FROM (@project_months) WHERE invoice_month <= '202601'),
centred AS (
  SELECT *, median(amount) OVER project AS middle FROM totals
  WINDOW project AS (PARTITION BY sub_account_id, project_id) QUALIFY count(*) OVER project >= 6),
spread AS (
  SELECT *, median(abs(amount - middle)) OVER (PARTITION BY sub_account_id, project_id) AS deviation FROM centred)
SELECT sub_account_id, project_id, invoice_month, amount / 4000000 AS month_cost, middle / 4000000 AS median_cost,
       deviation / 4000000 AS typical_deviation, (amount - middle) / deviation AS score
FROM spread WHERE deviation > 0 AND abs(amount - middle) > 5 * deviation
