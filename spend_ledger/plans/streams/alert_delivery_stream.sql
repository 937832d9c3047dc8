WITH lines AS (@log_lines),
starts AS (
  SELECT log_id, deployment_id, run_id, ts AS started_at FROM lines
  WHERE resource_type = 'service' AND resource_name = 'alerts' AND message = 'run started' AND run_id IS NOT NULL),
without_hits AS (
  SELECT DISTINCT deployment_id, run_id, true AS had_no_hits FROM lines
  WHERE message = 'run finished' AND try_cast((fields -> 'result_count')::VARCHAR AS DOUBLE) = 0)
SELECT starts.*, receipt_id, status_code,
       CASE WHEN receipt_id IS NOT NULL THEN 'attempted' WHEN had_no_hits THEN 'nothing_to_send' ELSE 'no_receipt' END
         AS result_state
FROM starts
LEFT JOIN without_hits USING (deployment_id, run_id)
LEFT JOIN delivery_receipts AS receipt
  ON receipt.deployment_id = starts.deployment_id AND receipt.run_id = starts.run_id
 AND posted_at BETWEEN started_at AND started_at + INTERVAL 120 SECOND
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY posted_at, receipt_id) = 1
