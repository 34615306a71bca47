SELECT * EXCLUDE (finished_at) FROM named_runs ORDER BY run_id DESC LIMIT 8
