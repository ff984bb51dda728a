-- Each app shrine's nearest map point within 50 m, by comparing every app point with every map point.
WITH s AS ({{shrines}}),
app AS (SELECT record_uid, lat, lon FROM s WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
osm AS (SELECT osm_id, any_value(lat) AS lat, any_value(lon) AS lon FROM osm_objects
        WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY osm_id),
d AS (
    SELECT a.record_uid, o.osm_id,
           2 * 6371010.0 * asin(least(1.0, sqrt(
               pow(sin((radians(o.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - a.lon) / 2), 2)))) AS distance_m
    FROM app a, osm o
),
r AS (SELECT *, row_number() OVER (PARTITION BY record_uid ORDER BY distance_m, osm_id) AS rn FROM d WHERE distance_m <= 50)
SELECT record_uid, osm_id, distance_m FROM r WHERE rn = 1
