-- Rows, keys and keys new to the stored records per UTC landing day of the change feed.
SELECT CAST(timezone('UTC', c._landed_at) AS DATE) AS landed_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT c._uid) AS BIGINT) AS keys,
       CAST(count(DISTINCT c._uid) FILTER (WHERE c._uid NOT IN (SELECT _uid FROM objects)) AS BIGINT) AS new_keys
FROM object_changes c
GROUP BY ALL
