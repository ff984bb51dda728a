-- Shrine records per type and decade of the first four digits of their year.
SELECT custom_document_type_id,
       (TRY_CAST(NULLIF(regexp_extract(year_raw, '[0-9]{4}'), '') AS BIGINT) // 10) * 10 AS decade_start,
       CAST(count(*) AS BIGINT) AS records
FROM ({{shrines}}) AS s
GROUP BY ALL
