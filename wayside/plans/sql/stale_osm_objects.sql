-- Stored map points removed, retagged or changed on the map.
WITH n AS (
    SELECT id, lat, lon, tags FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY edited_at) AS rn FROM osm_nodes) WHERE rn = 1
),
j AS (
    SELECT o.osm_id, n.id IS NULL AS removed,
           n.id IS NOT NULL AND NOT coalesce(n.tags['historic'] IN ('wayside_cross', 'wayside_shrine'), false) AS retagged,
           (o.lat IS DISTINCT FROM n.lat) OR (o.lon IS DISTINCT FROM n.lon)
           OR (o.name IS DISTINCT FROM n.tags['name']) OR (o.material IS DISTINCT FROM n.tags['material'])
           OR (o.start_date IS DISTINCT FROM n.tags['start_date'])
           OR (o.description IS DISTINCT FROM n.tags['description']) AS changed
    FROM osm_objects o LEFT JOIN n ON n.id = o.osm_id
),
p AS (SELECT osm_id, bool_or(removed) AS removed, bool_or(retagged) AS retagged, bool_or(changed) AS changed
      FROM j GROUP BY osm_id)
SELECT osm_id, CASE WHEN removed THEN 'removed' WHEN retagged THEN 'retagged' WHEN changed THEN 'changed' END AS status
FROM p WHERE removed OR retagged OR changed
