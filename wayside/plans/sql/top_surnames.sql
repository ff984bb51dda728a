-- The 100 most mentioned surnames, case ignored, ties by surname.
WITH counts AS (
    SELECT lower(last_name) AS surname, CAST(count(*) AS BIGINT) AS mentions,
           CAST(count(DISTINCT record_uid) AS BIGINT) AS records
    FROM ({{persons}}) AS p
    WHERE last_name <> ''
    GROUP BY lower(last_name)
)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, surname) AS BIGINT) AS rank, surname, mentions, records
FROM counts
ORDER BY mentions DESC, surname
LIMIT 100
