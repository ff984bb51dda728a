-- Point density of app shrines and map points on a 0.1-degree grid.
WITH s AS ({{shrines}}),
pts AS (
    SELECT CAST(floor(lat * 10) AS BIGINT) AS cell_lat10, CAST(floor(lon * 10) AS BIGINT) AS cell_lon10, 1 AS a, 0 AS o
    FROM s WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    UNION ALL
    SELECT CAST(floor(lat * 10) AS BIGINT), CAST(floor(lon * 10) AS BIGINT), 0, 1
    FROM (SELECT osm_id, any_value(lat) AS lat, any_value(lon) AS lon FROM osm_objects
          WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY osm_id)
)
SELECT cell_lat10, cell_lon10, CAST(sum(a) AS BIGINT) AS app_points, CAST(sum(o) AS BIGINT) AS osm_points
FROM pts GROUP BY ALL
