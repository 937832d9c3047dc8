WITH checked AS (
  SELECT parent_account_id, sub_account_id, project_id,
         status NOT IN ('UNLINKED',
                        if(billing_enabled, if(sub_account_open, 'ACTIVE', 'SUB_CLOSED'), 'BILLING_DISABLED'))
           AS status_mismatch,
         (status = 'UNLINKED') = (unlinked_at IS NULL) AS unlink_time,
         link_count < 1 OR (link_count > 1) = (relinked_at IS NULL) AS relink_count,
         ever_billed = (first_billed_month IS NULL) AS billed_month,
         NOT regexp_full_match(first_billed_month, '[0-9]{4}(0[1-9]|1[0-2])') AS month_format,
         billing_newly_started AND NOT ever_billed AS flag_unbilled,
         status <> 'UNLINKED' AND project_id <> ''
           AND count(*) FILTER (status <> 'UNLINKED') OVER (PARTITION BY project_id) > 1 AS linked_twice
  FROM link_ledger)
SELECT parent_account_id, sub_account_id, project_id, fault
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (parent_account_id, sub_account_id, project_id)) INTO NAME fault VALUE found)
WHERE found
