-- The map layer of every enabled region: map-service pins of enabled regions plus app shrine pins.
WITH s AS ({{shrines}}),
pins AS (
    SELECT 'osm' AS pin_source, CAST(osm_id AS VARCHAR) AS source_record_id, lat, lon, historic_type,
           start_date, description, voivodeship AS region
    FROM osm_objects
    WHERE voivodeship IN (SELECT voivodeship FROM region_boxes WHERE enabled) AND lat IS NOT NULL AND lon IS NOT NULL
    UNION ALL
    SELECT 'app', record_uid, lat, lon, 'typ_' || CAST(custom_document_type_id AS VARCHAR), year_raw,
           NULLIF(concat_ws(' | ', place, address, additional_info), ''), NULL
    FROM s
    WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT pin_source, source_record_id, lat, lon, historic_type, start_date, description,
    regexp_replace(CAST(lat AS VARCHAR), '\.0$', '') || ', ' || regexp_replace(CAST(lon AS VARCHAR), '\.0$', '') AS lat_lon,
    historic_type || ' | ' || coalesce(description, 'brak opisu') || ' | ' || coalesce(start_date, '') AS tooltip_text,
    region
FROM pins
