-- Records, records mentioning anyone and person mentions per record type as stored.
WITH per_record AS (SELECT record_uid, count(*) AS n FROM ({{persons}}) GROUP BY record_uid)
SELECT o.CustomDocumentTypeID AS custom_document_type_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(p.record_uid) AS BIGINT) AS records_with_persons, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS mentions
FROM objects o LEFT JOIN per_record p ON p.record_uid = o._uid
GROUP BY o.CustomDocumentTypeID
