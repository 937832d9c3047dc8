-- Each uploaded line with its first missing and its first mistyped field.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(json_line) THEN if(json_type(json_line) = 'OBJECT', json_line, NULL) END AS fields
  FROM snapshot_uploads),
typed AS (
  SELECT *, ['parent_account_id', 'sub_account_id', 'project_id',
             'billing_enabled', 'sub_account_open', 'sub_account_name'] AS names,
         ['VARCHAR', 'VARCHAR', 'VARCHAR', 'BOOLEAN', 'BOOLEAN', 'VARCHAR'] AS wanted
  FROM parsed),
found AS (SELECT *, [coalesce(json_type(fields, '$.' || name), 'NULL') FOR name IN names] AS types FROM typed)
SELECT upload_id, line_no, deployment_id, uploaded_at, fields,
       [names[i] FOR i IN range(1, 6) IF types[i] = 'NULL'][1] AS missing,
       [names[i] FOR i IN range(1, 7) IF types[i] NOT IN ('NULL', wanted[i])][1] AS mistyped
FROM found
