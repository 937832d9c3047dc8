WITH lines AS (@upload_lines),
accepted AS (
  SELECT deployment_id, uploaded_at, upload_id FROM lines GROUP BY ALL HAVING count(coalesce(missing, mistyped)) = 0),
staged AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY uploaded_at DESC, upload_id DESC) = 1)
SELECT deployment_id, upload_id, line_no,
       fields ->> 'parent_account_id' AS parent_account_id, fields ->> 'sub_account_id' AS sub_account_id,
       fields ->> 'sub_account_name' AS sub_account_name, fields ->> 'project_id' AS project_id,
       (fields ->> 'billing_enabled') = 'true' AS billing_enabled,
       (fields ->> 'sub_account_open') = 'true' AS sub_account_open
FROM lines JOIN staged USING (deployment_id, uploaded_at, upload_id)
