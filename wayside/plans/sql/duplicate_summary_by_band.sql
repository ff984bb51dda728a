-- Duplicate pairs and distinct records involved per record type and distance band.
WITH p AS ({{duplicate_candidates}}),
sides AS (
    SELECT custom_document_type_id_a AS type_id, distance_bucket, record_uid_a AS u FROM p
    UNION ALL
    SELECT custom_document_type_id_a, distance_bucket, record_uid_b FROM p
)
SELECT type_id, distance_bucket, CAST(count(*) / 2 AS BIGINT) AS pairs, CAST(count(DISTINCT u) AS BIGINT) AS records
FROM sides GROUP BY ALL
