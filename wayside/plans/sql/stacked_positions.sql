-- Positions held exactly by three or more shrine records.
WITH s AS ({{shrines}})
SELECT s.lat, s.lon, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT o.CreateUserID) AS BIGINT) AS creators,
       CAST(count(DISTINCT s.custom_document_type_id) AS BIGINT) AS types
FROM s JOIN objects o ON o._uid = s.record_uid
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
GROUP BY s.lat, s.lon
HAVING count(*) >= 3
