-- One row per person mention of the app records, for DuckDB over the stored tables.
WITH recs AS (
    SELECT _uid, Address, GeoLat, GeoLon, Persons
    FROM objects
    WHERE Persons IS NOT NULL AND Persons <> '[]' AND json_valid(Persons)
),
arrays AS (
    SELECT * FROM recs WHERE json_type(Persons) = 'ARRAY'
),
elements AS (
    SELECT _uid, Address, GeoLat, GeoLon, unnest(json_extract(Persons, '$[*]')) AS e
    FROM arrays
),
objs AS (
    SELECT * FROM elements WHERE json_type(e) = 'OBJECT'
),
fields AS (
    SELECT _uid, Address, GeoLat, GeoLon,
        CASE json_type(e, '$.FirstName') WHEN 'VARCHAR' THEN json_extract_string(e, '$.FirstName')
             WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL
             ELSE CAST(json_extract(e, '$.FirstName') AS VARCHAR) END AS fn,
        CASE json_type(e, '$.LastName') WHEN 'VARCHAR' THEN json_extract_string(e, '$.LastName')
             WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL
             ELSE CAST(json_extract(e, '$.LastName') AS VARCHAR) END AS ln,
        CASE json_type(e, '$.MaidenName') WHEN 'VARCHAR' THEN json_extract_string(e, '$.MaidenName')
             WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL
             ELSE CAST(json_extract(e, '$.MaidenName') AS VARCHAR) END AS mn,
        CASE json_type(e, '$.BirthYear') WHEN 'VARCHAR' THEN json_extract_string(e, '$.BirthYear')
             WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL
             ELSE CAST(json_extract(e, '$.BirthYear') AS VARCHAR) END AS by_raw,
        CASE json_type(e, '$.DeathYear') WHEN 'VARCHAR' THEN json_extract_string(e, '$.DeathYear')
             WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL
             ELSE CAST(json_extract(e, '$.DeathYear') AS VARCHAR) END AS dy_raw,
        CASE json_type(e, '$.Age') WHEN 'VARCHAR' THEN json_extract_string(e, '$.Age')
             WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL
             ELSE CAST(json_extract(e, '$.Age') AS VARCHAR) END AS age_raw,
        CASE json_type(e, '$.AddInfo') WHEN 'VARCHAR' THEN json_extract_string(e, '$.AddInfo')
             WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL
             ELSE CAST(json_extract(e, '$.AddInfo') AS VARCHAR) END AS ai
    FROM objs
),
named AS (
    SELECT * FROM fields WHERE ln IS NOT NULL AND ln <> ''
),
trimmed AS (
    SELECT _uid, Address,
        regexp_replace(CAST(GeoLat AS VARCHAR), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS lat_t,
        regexp_replace(CAST(GeoLon AS VARCHAR), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS lon_t,
        regexp_replace(fn, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS first_name,
        regexp_replace(ln, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS last_name,
        regexp_replace(mn, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS maiden_name,
        TRY_CAST(NULLIF(regexp_extract(by_raw, '[0-9]{4}'), '') AS BIGINT) AS birth_year,
        TRY_CAST(NULLIF(regexp_extract(dy_raw, '[0-9]{4}'), '') AS BIGINT) AS death_year,
        regexp_replace(age_raw, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS age_t,
        NULLIF(regexp_replace(ai, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS add_info
    FROM named
),
typed AS (
    SELECT _uid AS record_uid, Address AS address,
        CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(lat_t AS DOUBLE) END AS geo_lat,
        CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(lon_t AS DOUBLE) END AS geo_lon,
        first_name, last_name, maiden_name, birth_year, death_year,
        CASE WHEN regexp_full_match(age_t, '[+-]?[0-9]+') THEN TRY_CAST(age_t AS BIGINT) END AS age,
        add_info,
        CASE WHEN death_year - birth_year BETWEEN 0 AND 130 THEN death_year - birth_year END AS age_calculated
    FROM trimmed
)
SELECT record_uid, address, geo_lat, geo_lon, first_name, last_name, maiden_name, birth_year, death_year,
       age, add_info, age_calculated, coalesce(age, age_calculated) AS age_effective
FROM typed
