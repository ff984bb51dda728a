-- App and map points of region 'gorzanskie' with no point of the other source within 50 m.
WITH s AS ({{shrines}}),
box AS (SELECT * FROM region_boxes WHERE voivodeship = 'gorzanskie'),
app AS (SELECT record_uid, lat, lon FROM s, box
        WHERE s.lat BETWEEN box.south AND box.north AND s.lon BETWEEN box.west AND box.east),
osm AS (SELECT osm_id, any_value(lat) AS lat, any_value(lon) AS lon FROM osm_objects
        WHERE voivodeship = 'gorzanskie' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY osm_id),
d AS (
    SELECT a.record_uid, o.osm_id,
           2 * 6371010.0 * asin(least(1.0, sqrt(
               pow(sin((radians(o.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - a.lon) / 2), 2)))) AS dist
    FROM app a, osm o
),
near AS (SELECT * FROM d WHERE dist <= 50)
SELECT 'app' AS pin_source, record_uid AS source_record_id, lat, lon FROM app
WHERE record_uid NOT IN (SELECT record_uid FROM near)
UNION ALL
SELECT 'osm', CAST(osm_id AS VARCHAR), lat, lon FROM osm
WHERE osm_id NOT IN (SELECT osm_id FROM near)
