-- Change-feed rows the strict watermark test skips, per UTC landing day and reason.
WITH w AS (SELECT max(_updatedAt) AS w FROM objects),
r AS (
    SELECT CAST(timezone('UTC', c._landed_at) AS DATE) AS landed_date, c._uid,
           CASE WHEN c._updatedAt IS NULL THEN 'null_version'
                WHEN c._updatedAt <= w.w THEN 'behind_watermark' END AS reason
    FROM object_changes c, w
)
SELECT landed_date, reason, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT _uid) AS BIGINT) AS key_count
FROM r WHERE reason IS NOT NULL GROUP BY ALL
