-- Each distinct cursor run with the previous run's cursor and a moved-back flag.
WITH runs AS (SELECT DISTINCT run_at, osm_base_timestamp FROM sync_log)
SELECT run_at, osm_base_timestamp,
       lag(osm_base_timestamp) OVER (ORDER BY run_at, osm_base_timestamp) AS previous_cursor,
       coalesce(osm_base_timestamp < lag(osm_base_timestamp) OVER (ORDER BY run_at, osm_base_timestamp), false)
           AS moved_back
FROM runs
