SELECT * EXCLUDE (run_no) FROM (@snapshots)
