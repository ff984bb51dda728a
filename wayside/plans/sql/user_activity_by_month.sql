-- Records created per user and month, app and census records side by side.
WITH rows AS (
    SELECT CreateUserID AS create_user_id, CAST(date_trunc('month', _createdAt) AS DATE) AS month, 1 AS a, 0 AS c
    FROM objects WHERE CreateUserID IS NOT NULL
    UNION ALL
    SELECT CreateUserID, CAST(date_trunc('month', _createdAt) AS DATE), 0, 1
    FROM census WHERE CreateUserID IS NOT NULL
)
SELECT create_user_id, month, CAST(sum(a) AS BIGINT) AS objects_created, CAST(sum(c) AS BIGINT) AS census_created
FROM rows GROUP BY create_user_id, month
