-- Greatest non-empty base timestamp of the valid landed responses, compared as text.
WITH {{_payload_elements}}
SELECT max(NULLIF(json_extract_string(body, '$.osm3s.timestamp_osm_base'), '')) AS next_cursor
FROM parsed WHERE status <> 'invalid_json'
