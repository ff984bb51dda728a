-- Cleaned shrine and cross records (types 1 to 5), for DuckDB over the stored tables.
WITH t AS (
    SELECT _uid,
        regexp_replace(CAST(CustomDocumentTypeID AS VARCHAR), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS type_t,
        NULLIF(regexp_replace(Place, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS place,
        NULLIF(regexp_replace(Address, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS address,
        NULLIF(regexp_replace(AdditionalInfo, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS additional_info,
        CAST(Year AS VARCHAR) AS year_raw,
        regexp_replace(CAST(GeoLat AS VARCHAR), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS lat_t,
        regexp_replace(CAST(GeoLon AS VARCHAR), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS lon_t
    FROM objects
),
typed AS (
    SELECT _uid AS record_uid,
        CASE WHEN regexp_full_match(type_t, '[+-]?[0-9]+') THEN TRY_CAST(type_t AS BIGINT) END AS custom_document_type_id,
        place, address, additional_info, year_raw,
        CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(lon_t AS DOUBLE) END AS lon
    FROM t
)
SELECT * FROM typed WHERE custom_document_type_id BETWEEN 1 AND 5
