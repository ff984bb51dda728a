-- The validation rules of the app records as one boolean column per issue code.
WITH t AS (
    SELECT *,
        regexp_replace(CAST(CustomDocumentTypeID AS VARCHAR), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS type_t,
        regexp_replace(CAST(GeoLat AS VARCHAR), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS lat_t,
        regexp_replace(CAST(GeoLon AS VARCHAR), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS lon_t
    FROM objects
),
f AS (
    SELECT *,
        coalesce(regexp_full_match(lat_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
            AND coalesce(regexp_full_match(lon_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS coords_ok
    FROM t
)
SELECT _uid,
    CreateUserID IS NULL AS no_creator,
    CustomDocumentTypeID IS NULL AS no_type,
    CustomDocumentTypeID IS NOT NULL AND NOT coalesce(regexp_full_match(type_t, '[+-]?[0-9]+'), false) AS bad_type,
    NOT coords_ok AS no_coordinates,
    coords_ok AND NOT (TRY_CAST(lat_t AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(lon_t AS DOUBLE) BETWEEN -180 AND 180)
        AS coordinates_out_of_range,
    Persons IS NOT NULL AND NOT (json_valid(Persons) AND CASE WHEN json_valid(Persons) THEN json_type(Persons) = 'ARRAY' END)
        AS persons_not_array,
    _updatedAt IS NULL AS no_update_time,
    coalesce(_updatedAt < _createdAt, false) AS update_before_create
FROM f
