SELECT run_at, count(*) FILTER (change_type <> 'unlinked') AS snapshot_links,
       count(*) FILTER (change_type = 'inserted') AS inserted,
       count(*) FILTER (change_type = 'relinked') AS relinked,
       count(*) FILTER (change_type = 'updated') AS updated,
       count(*) FILTER (change_type = 'unchanged') AS unchanged,
       count(*) FILTER (change_type = 'unlinked') AS unlinked
FROM (@completed_runs) LEFT JOIN (@changes_per_run) USING (run_at)
GROUP BY run_at
