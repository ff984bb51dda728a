-- The 20 users with the most app and census records together.
WITH rows AS (
    SELECT CreateUserID AS u, 1 AS a, 0 AS c FROM objects WHERE CreateUserID IS NOT NULL
    UNION ALL
    SELECT CreateUserID, 0, 1 FROM census WHERE CreateUserID IS NOT NULL
),
per_user AS (
    SELECT u AS create_user_id, CAST(sum(a) AS BIGINT) AS objects_count, CAST(sum(c) AS BIGINT) AS census_count,
           CAST(sum(a) + sum(c) AS BIGINT) AS total
    FROM rows GROUP BY u
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, create_user_id) AS BIGINT) AS rank, *
FROM per_user ORDER BY total DESC, create_user_id LIMIT 20
