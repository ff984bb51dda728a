-- Records per creator and record type, census records included.
SELECT CreateUserID AS create_user_id, coalesce('typ_' || CAST(CustomDocumentTypeID AS VARCHAR), 'typ_unknown') AS record_type,
       CAST(count(*) AS BIGINT) AS records_count
FROM objects WHERE CreateUserID IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT CreateUserID, 'spisy_rewizyjne', CAST(count(*) AS BIGINT)
FROM census WHERE CreateUserID IS NOT NULL
GROUP BY ALL
