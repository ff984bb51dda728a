-- Run summary of the payload load of 2026-07-01, one row per enabled region.
WITH {{_payload_elements}},
counted AS (
    SELECT voivodeship, CASE WHEN status = 'ok' THEN json_array_length(body, '$.elements') ELSE 0 END AS n FROM parsed
),
merged AS ({{ingest_osm_payloads}})
SELECT '2026-07-01' AS run_date,
       CASE WHEN (SELECT count(*) FROM sync_log) > 0 THEN 'INKREMENTALNY' ELSE 'PEŁNY (pierwszy run)' END AS mode,
       (SELECT osm_base_timestamp FROM sync_log ORDER BY run_at DESC LIMIT 1) AS newer_since,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM counted) AS staging_count,
       (SELECT CAST(count(*) AS BIGINT) FROM merged) AS raw_count,
       b.voivodeship,
       CAST(coalesce((SELECT sum(n) FROM counted c WHERE c.voivodeship = b.voivodeship), 0) AS BIGINT) AS region_count
FROM region_boxes b WHERE b.enabled
