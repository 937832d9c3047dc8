WITH scans AS (
  SELECT deployment_id, ts, try_cast(fields ->> 'scanned_bytes' AS BIGINT) AS bytes
  FROM (@log_lines) WHERE json_type(fields, '$.scanned_bytes') IN ('UBIGINT', 'BIGINT'))
SELECT deployment_id, strftime(timezone('Asia/Tokyo', ts), '%Y%m') AS scan_month, count(*) AS scans,
       sum(bytes)::BIGINT AS total_bytes, max(bytes) AS max_bytes, count(*) FILTER (bytes > 10737418240) AS large_scans
FROM scans WHERE bytes >= 0 GROUP BY ALL
