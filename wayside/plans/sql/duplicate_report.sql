-- One escaped HTML table row per duplicate pair, nearest first.
WITH p AS ({{duplicate_candidates}}),
t AS (
    SELECT *, [record_uid_a, record_uid_b, CAST(custom_document_type_id_a AS VARCHAR),
               CAST(custom_document_type_id_b AS VARCHAR), address_a, address_b, place_a, place_b, year_a, year_b,
               CAST(distance_m AS VARCHAR)] AS cells
    FROM p
)
SELECT record_uid_a, custom_document_type_id_a, address_a, place_a, year_a,
       record_uid_b, custom_document_type_id_b, address_b, place_b, year_b, distance_m,
       '<tr>' || list_reduce(list_transform(cells, lambda c: '<td>' || replace(replace(replace(replace(replace(
           coalesce(c, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') || '</td>'),
           lambda a, b: a || b) || '</tr>' AS html_row
FROM t
ORDER BY distance_m, record_uid_a, record_uid_b
