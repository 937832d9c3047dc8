-- The stored ledger after each batch of `schedule` in turn, on the `lines` exported by its time.
-- The including query defines both.
WITH RECURSIVE numbered AS (SELECT *, row_number() OVER (ORDER BY run_at, batch_type) AS step FROM schedule),
history AS (
  SELECT 0::BIGINT AS step, [] || list(link_ledger) AS links FROM link_ledger
  UNION ALL (
    WITH batch AS (SELECT numbered.* FROM numbered JOIN history ON numbered.step = history.step + 1),
    stored AS (SELECT unnest(links, recursive := true) FROM history),
    visible_lines AS (SELECT * FROM lines WHERE export_time <= (SELECT run_at FROM batch))
    SELECT step, if(batch_type = 'daily', (SELECT list(link) FROM (@after_daily_batch) AS link),
                                          (SELECT list(link) FROM (@after_monthly_batch) AS link))
    FROM batch))
SELECT unnest(links, recursive := true) FROM history WHERE step = (SELECT count(*) FROM numbered)
