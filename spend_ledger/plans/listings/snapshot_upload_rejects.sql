SELECT upload_id, line_no, deployment_id,
       CASE WHEN fields IS NULL THEN 'not_object'
            WHEN missing IS NULL THEN 'wrong_type' ELSE 'missing_required' END AS reason,
       if(fields IS NULL, NULL, coalesce(missing, mistyped)) AS field_name
FROM (@upload_lines)
WHERE coalesce(missing, mistyped) IS NOT NULL
