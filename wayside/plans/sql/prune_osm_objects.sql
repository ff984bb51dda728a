-- Stored map points whose id is still a wayside node on the map.
SELECT o.* FROM osm_objects o
WHERE o.osm_id IN (SELECT id FROM osm_nodes
                   WHERE type = 'node' AND tags['historic'] IN ('wayside_cross', 'wayside_shrine'))
