WITH links AS (SELECT run_at, account_name, project_id, count(*) AS copies FROM project_listings GROUP BY ALL),
shared AS (SELECT run_at, project_id FROM links WHERE project_id <> '' GROUP BY ALL HAVING count(*) > 1),
orphans AS (SELECT * FROM links ANTI JOIN account_listings USING (run_at, account_name)),
runs AS (
  SELECT *, (SELECT max(run_at) FROM listing_runs WHERE completed AND run_at < run.run_at) AS baseline
  FROM listing_runs AS run),
vanished AS (
  SELECT runs.run_at, account_name, project_id FROM runs JOIN links ON links.run_at = baseline
  EXCEPT SELECT run_at, account_name, project_id FROM links)
SELECT run_at, completed,
       (SELECT count(DISTINCT account_name) FROM account_listings WHERE run_at = runs.run_at) AS accounts,
       (SELECT count(*) FROM links WHERE run_at = runs.run_at) AS links,
       (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM links WHERE run_at = runs.run_at) AS repeated_rows,
       (SELECT count(*) FROM links WHERE run_at = runs.run_at AND project_id = '') AS empty_ids,
       (SELECT count(*) FROM orphans WHERE run_at = runs.run_at) AS orphan_links,
       (SELECT count(*) FROM shared WHERE run_at = runs.run_at) AS shared_projects,
       if(baseline IS NULL, NULL, (SELECT count(*) FROM vanished WHERE run_at = runs.run_at)) AS vanished_links
FROM runs
