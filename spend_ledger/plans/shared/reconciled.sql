-- `ledger` after `snapshot`, as of the one row of `batch`. The including query defines all three.
WITH compared AS (
  SELECT parent_account_id, sub_account_id, project_id, ledger AS old, snapshot AS new,
         (SELECT run_at FROM batch) AS t,
         CASE WHEN ledger.status IS NULL THEN 'inserted'
              WHEN snapshot.status IS NULL
                THEN if(ledger.status <> 'UNLINKED' AND ledger.last_fetched_at < (SELECT run_at FROM batch),
                        'unlinked', 'unchanged')
              WHEN ledger.status = 'UNLINKED' THEN 'relinked'
              WHEN (ledger.sub_account_name, ledger.billing_enabled, ledger.sub_account_open) IS DISTINCT FROM
                   (snapshot.sub_account_name, snapshot.billing_enabled, snapshot.sub_account_open) THEN 'updated'
              ELSE 'unchanged' END AS change_type,
         snapshot.status IS NOT NULL AS is_listed
  FROM ledger FULL JOIN snapshot USING (parent_account_id, sub_account_id, project_id))
SELECT parent_account_id, sub_account_id,
       if(is_listed, new.sub_account_name, old.sub_account_name) AS sub_account_name,
       project_id,
       coalesce(new.billing_enabled, old.billing_enabled) AS billing_enabled,
       coalesce(new.sub_account_open, old.sub_account_open) AS sub_account_open,
       if(change_type = 'unlinked', 'UNLINKED', coalesce(new.status, old.status)) AS status,
       coalesce(old.linked_at, t) AS linked_at,
       CASE change_type WHEN 'unlinked' THEN t WHEN 'relinked' THEN NULL ELSE old.unlinked_at END AS unlinked_at,
       if(change_type = 'relinked', t, old.relinked_at) AS relinked_at,
       coalesce(old.link_count, 1) + (change_type = 'relinked')::INT AS link_count,
       if(is_listed, t, old.last_fetched_at) AS last_fetched_at,
       if(change_type = 'unchanged', old.updated_at, t) AS updated_at,
       old.prev_month_cost AS prev_month_cost,
       old.cost_currency AS cost_currency,
       old.ever_billed IS TRUE AS ever_billed,
       old.first_billed_month AS first_billed_month,
       old.billing_newly_started IS TRUE AS billing_newly_started,
       change_type
FROM compared
