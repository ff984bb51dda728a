-- Cursor recorded by the latest run.
SELECT DISTINCT osm_base_timestamp, run_at FROM sync_log
WHERE run_at = (SELECT max(run_at) FROM sync_log)
