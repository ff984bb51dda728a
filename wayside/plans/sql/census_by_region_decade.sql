-- Census records per trimmed region and decade of the census year.
WITH t AS (
    SELECT NULLIF(regexp_replace(Region, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS region,
           regexp_replace(CAST(Year AS VARCHAR), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS year_t
    FROM census
),
y AS (
    SELECT region, CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+') THEN TRY_CAST(year_t AS BIGINT) END AS yr FROM t
)
SELECT region, CAST(floor(yr / 10) * 10 AS BIGINT) AS decade_start, CAST(count(*) AS BIGINT) AS records
FROM y GROUP BY ALL
