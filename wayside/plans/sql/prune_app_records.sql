-- Stored records missing from the latest complete key export of their collection.
WITH exports AS (
    SELECT collection, exported_at FROM key_exports
    GROUP BY collection, exported_at
    HAVING sum(len(keys)) > 0 AND bool_and(len(keys) = key_count)
),
latest AS (SELECT collection, max(exported_at) AS exported_at FROM exports GROUP BY collection),
listed AS (SELECT collection, unnest(keys) AS key FROM key_exports JOIN latest USING (collection, exported_at)),
stored AS (
    SELECT 'objects' AS collection, _uid, _createdAt, CreateUserID FROM objects
    UNION ALL SELECT 'census', _uid, _createdAt, CreateUserID FROM census
)
SELECT s.collection, _uid AS record_uid, _createdAt AS created_at, CreateUserID AS create_user_id, exported_at
FROM stored s JOIN latest USING (collection)
WHERE _createdAt <= exported_at AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.collection = s.collection AND l.key = s._uid)
