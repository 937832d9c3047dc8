WITH receipts AS (
  SELECT DISTINCT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS fields
  FROM delivery_receipts)
SELECT receipt_id, deployment_id, channel, posted_at,
       CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code BETWEEN 400 AND 599 THEN 'http_error'
            WHEN fields IS NULL THEN 'bad_body'
            WHEN coalesce((fields -> 'ok')::VARCHAR, 'null') IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')
              THEN 'refused'
            ELSE 'delivered' END AS outcome,
       if(outcome = 'refused' AND json_type(fields, '$.error') = 'VARCHAR', fields ->> 'error', NULL) AS error_code
FROM receipts
