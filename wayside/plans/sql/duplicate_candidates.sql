-- Same-type shrine pairs within 50 m, by a brute-force comparison of every pair of one type.
WITH pts AS (
    SELECT record_uid, custom_document_type_id, 'typ_' || CAST(custom_document_type_id AS VARCHAR) AS object_type,
           place, address, additional_info, year_raw AS year, lat, lon
    FROM ({{shrines}}) AS s
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.record_uid AS record_uid_a, a.custom_document_type_id AS custom_document_type_id_a,
           a.object_type AS object_type_a, a.place AS place_a, a.address AS address_a,
           a.additional_info AS additional_info_a, a.year AS year_a,
           b.record_uid AS record_uid_b, b.custom_document_type_id AS custom_document_type_id_b,
           b.object_type AS object_type_b, b.place AS place_b, b.address AS address_b,
           b.additional_info AS additional_info_b, b.year AS year_b,
           a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
           2 * 6371010.0 * asin(least(1.0, sqrt(
               pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS d
    FROM pts a JOIN pts b
      ON a.custom_document_type_id = b.custom_document_type_id AND a.record_uid < b.record_uid
)
SELECT * EXCLUDE (d), round(d, 2) AS distance_m,
       CASE WHEN round(d, 2) <= 5 THEN '0-5m' WHEN round(d, 2) <= 10 THEN '5-10m'
            WHEN round(d, 2) <= 25 THEN '10-25m' ELSE '25-50m' END AS distance_bucket
FROM pairs
WHERE d <= 50
ORDER BY distance_m, record_uid_a, record_uid_b
