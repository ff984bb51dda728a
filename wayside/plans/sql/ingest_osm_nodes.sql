-- Wayside nodes edited after the cursor, inside an enabled box, replacing their stored rows.
WITH c AS (SELECT CAST(osm_base_timestamp AS TIMESTAMPTZ) AS c FROM sync_log ORDER BY run_at DESC LIMIT 1),
n AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY edited_at) AS rn FROM osm_nodes)
    WHERE rn = 1 AND type = 'node' AND tags['historic'] IN ('wayside_cross', 'wayside_shrine')
      AND edited_at > (SELECT c FROM c) AND lat IS NOT NULL AND lon IS NOT NULL
),
boxed AS (
    SELECT n.id AS osm_id, n.type AS osm_type, n.tags['historic'] AS historic_type, n.lat, n.lon,
           n.tags['name'] AS name, n.tags['material'] AS material, n.tags['start_date'] AS start_date,
           n.tags['description'] AS description, b.voivodeship,
           TIMESTAMPTZ '2026-07-01 03:00:00+00' AS fetched_at,
           row_number() OVER (PARTITION BY n.id ORDER BY b.ordinal DESC) AS rn
    FROM n JOIN region_boxes b
      ON b.enabled AND n.lat BETWEEN b.south AND b.north AND n.lon BETWEEN b.west AND b.east
),
batch AS (SELECT * EXCLUDE (rn) FROM boxed WHERE rn = 1)
SELECT * FROM osm_objects WHERE osm_id NOT IN (SELECT osm_id FROM batch)
UNION ALL
SELECT * FROM batch
