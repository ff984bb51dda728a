-- Records linked through chains of duplicate pairs, by a recursive reachability search.
WITH RECURSIVE p AS ({{duplicate_candidates}}),
e AS (
    SELECT record_uid_a AS a, record_uid_b AS b FROM p
    UNION SELECT record_uid_b, record_uid_a FROM p
),
reach(v, r) AS (
    SELECT a, a FROM e
    UNION
    SELECT reach.v, e.b FROM reach JOIN e ON e.a = reach.r
),
types AS (
    SELECT record_uid_a AS v, custom_document_type_id_a AS t FROM p
    UNION SELECT record_uid_b, custom_document_type_id_b FROM p
)
SELECT reach.v AS record_uid, min(reach.r) AS cluster_id, CAST(count(DISTINCT reach.r) AS BIGINT) AS cluster_size,
       min(types.t) AS type_id
FROM reach JOIN types ON types.v = reach.v
GROUP BY reach.v
