SELECT parent_account_id, sub_account_id, project_id, old.status AS status_before, new.status AS status_after,
       concat_ws(',',
         if(old.sub_account_name IS DISTINCT FROM new.sub_account_name, 'sub_account_name', NULL),
         if(old.billing_enabled IS DISTINCT FROM new.billing_enabled, 'billing_enabled', NULL),
         if(old.sub_account_open IS DISTINCT FROM new.sub_account_open, 'sub_account_open', NULL),
         if(old.status IS DISTINCT FROM new.status, 'status', NULL),
         if(old.linked_at IS DISTINCT FROM new.linked_at, 'linked_at', NULL),
         if(old.unlinked_at IS DISTINCT FROM new.unlinked_at, 'unlinked_at', NULL),
         if(old.relinked_at IS DISTINCT FROM new.relinked_at, 'relinked_at', NULL),
         if(old.link_count IS DISTINCT FROM new.link_count, 'link_count', NULL),
         if(old.ever_billed IS DISTINCT FROM new.ever_billed, 'ever_billed', NULL),
         if(old.first_billed_month IS DISTINCT FROM new.first_billed_month, 'first_billed_month', NULL),
         if(old.billing_newly_started IS DISTINCT FROM new.billing_newly_started, 'billing_newly_started', NULL)
       ) AS changed_columns
FROM (@daily_link_sync) AS new LEFT JOIN link_ledger AS old USING (parent_account_id, sub_account_id, project_id)
WHERE changed_columns <> ''
