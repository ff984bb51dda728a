-- Wayside crosses and shrines edited after the latest run's cursor, one row per node.
WITH c AS (
    SELECT CAST(osm_base_timestamp AS TIMESTAMPTZ) AS c FROM sync_log ORDER BY run_at DESC LIMIT 1
),
sel AS (
    SELECT n.*, row_number() OVER (PARTITION BY n.id ORDER BY n.edited_at) AS rn
    FROM osm_nodes n, c
    WHERE n.type = 'node' AND n.tags['historic'] IN ('wayside_cross', 'wayside_shrine') AND n.edited_at > c.c
)
SELECT id, type, lat, lon, tags, edited_at FROM sel WHERE rn = 1
