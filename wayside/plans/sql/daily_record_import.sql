-- Batch and stored row totals of the daily app import.
SELECT 'objects' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM ({{extract_changed_objects}})) AS batch_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({{ingest_objects_incremental}})) AS stored_rows
UNION ALL
SELECT 'census', (SELECT CAST(count(*) AS BIGINT) FROM census), (SELECT CAST(count(*) AS BIGINT) FROM census)
