-- Elements of the distinct, valid landed responses, with their position in the body.
distinct_payloads AS (
    SELECT voivodeship, fetched_at, any_value(body) AS body, count(*) AS copies
    FROM osm_payloads GROUP BY voivodeship, fetched_at
),
parsed AS (
    SELECT voivodeship, fetched_at, copies, body,
           CASE WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN coalesce(json_type(body, '$.elements'), '') <> 'ARRAY' THEN 'no_elements'
                ELSE 'ok' END AS status
    FROM distinct_payloads
),
lists AS (
    SELECT voivodeship, fetched_at, json_extract_string(body, '$.osm3s.timestamp_osm_base') AS ts,
           json_extract(body, '$.elements[*]') AS l
    FROM parsed WHERE status = 'ok'
),
elements AS (
    SELECT voivodeship, fetched_at, ts, unnest(l) AS e, generate_subscripts(l, 1) AS pos FROM lists
),
fields AS (
    SELECT voivodeship, fetched_at, ts, pos,
        TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
        json_extract_string(e, '$.type') AS type,
        regexp_replace(CASE json_type(e, '$.lat') WHEN 'VARCHAR' THEN json_extract_string(e, '$.lat')
                            ELSE CAST(json_extract(e, '$.lat') AS VARCHAR) END,
                       '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS lat_t,
        regexp_replace(CASE json_type(e, '$.lon') WHEN 'VARCHAR' THEN json_extract_string(e, '$.lon')
                            ELSE CAST(json_extract(e, '$.lon') AS VARCHAR) END,
                       '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS lon_t,
        json_extract_string(e, '$.tags.historic') AS historic,
        json_extract_string(e, '$.tags.name') AS name,
        json_extract_string(e, '$.tags.material') AS material,
        json_extract_string(e, '$.tags.start_date') AS start_date,
        json_extract_string(e, '$.tags.description') AS description
    FROM elements
),
flat AS (
    SELECT id, type,
        CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(lon_t AS DOUBLE) END AS lon,
        historic, name, material, start_date, description, voivodeship, fetched_at, ts AS timestamp_osm_base, pos
    FROM fields
),
point_batch AS (
    SELECT osm_id, osm_type, historic_type, lat, lon, name, material, start_date, description, voivodeship, fetched_at
    FROM (
        SELECT f.id AS osm_id, f.type AS osm_type, f.historic AS historic_type, f.lat, f.lon, f.name, f.material,
               f.start_date, f.description, f.voivodeship, f.fetched_at,
               row_number() OVER (PARTITION BY f.id ORDER BY f.fetched_at DESC, b.ordinal DESC NULLS LAST,
                                  f.pos DESC) AS rn
        FROM flat f LEFT JOIN region_boxes b ON b.voivodeship = f.voivodeship
    ) WHERE rn = 1
)
