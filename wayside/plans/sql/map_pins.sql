-- One map layer: map-service pins of region 'gorzanskie' plus app shrine pins of every region.
WITH s AS ({{shrines}}),
pins AS (
    SELECT 'osm' AS pin_source, CAST(osm_id AS VARCHAR) AS source_record_id, lat, lon, historic_type,
           start_date, description
    FROM osm_objects
    WHERE voivodeship = 'gorzanskie' AND lat IS NOT NULL AND lon IS NOT NULL
    UNION ALL
    SELECT 'app', record_uid, lat, lon, 'typ_' || CAST(custom_document_type_id AS VARCHAR), year_raw,
           NULLIF(concat_ws(' | ', place, address, additional_info), '')
    FROM s
    WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT *,
    regexp_replace(CAST(lat AS VARCHAR), '\.0$', '') || ', ' || regexp_replace(CAST(lon AS VARCHAR), '\.0$', '') AS lat_lon,
    historic_type || ' | ' || coalesce(description, 'brak opisu') || ' | ' || coalesce(start_date, '') AS tooltip_text
FROM pins
