-- Distinct stored map points per region and historic type.
SELECT voivodeship, historic_type, CAST(count(DISTINCT osm_id) AS BIGINT) AS points
FROM osm_objects GROUP BY ALL
