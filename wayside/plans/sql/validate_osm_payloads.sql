-- Status, element count, base timestamp and copies per distinct landed response.
WITH {{_payload_elements}}
SELECT voivodeship, fetched_at, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(body, '$.elements') ELSE 0 END AS BIGINT) AS element_count,
       CASE WHEN status <> 'invalid_json' THEN NULLIF(json_extract_string(body, '$.osm3s.timestamp_osm_base'), '') END
           AS base_timestamp,
       CAST(copies AS BIGINT) AS copies
FROM parsed
