-- One stored row per map point: latest fetch, then the region of greater ordinal.
WITH r AS (
    SELECT o.*, row_number() OVER (PARTITION BY o.osm_id ORDER BY o.fetched_at DESC, b.ordinal DESC NULLS LAST) AS rn
    FROM osm_objects o LEFT JOIN region_boxes b ON b.voivodeship = o.voivodeship
)
SELECT osm_id, osm_type, historic_type, lat, lon, name, material, start_date, description, voivodeship, fetched_at
FROM r WHERE rn = 1
