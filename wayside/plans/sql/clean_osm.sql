-- Stored map points with their 11 columns.
SELECT osm_id, osm_type, historic_type, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, name, material,
       start_date, description, voivodeship, fetched_at
FROM osm_objects
