SELECT run_at, sub_account_id, project_id, change_type, status FROM (@changes_per_run) WHERE change_type <> 'unchanged'
