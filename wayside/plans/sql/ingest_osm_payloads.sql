-- Stored map points with every point of the landed responses replaced by its latest fetched row.
WITH {{_payload_elements}}
SELECT * FROM osm_objects WHERE osm_id NOT IN (SELECT osm_id FROM point_batch)
UNION ALL
SELECT * FROM point_batch
