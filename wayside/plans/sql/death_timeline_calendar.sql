-- Every calendar decade (1600 to 2030) and age band, with the death count or zero.
WITH decades AS (
    SELECT DISTINCT (y // 10) * 10 AS decade_start,
           CAST((y // 10) * 10 AS VARCHAR) || '–' || CAST((y // 10) * 10 + 9 AS VARCHAR) AS decade_label
    FROM range(1600, 2031) AS r(y)
),
bands AS (
    SELECT * FROM (VALUES ('0-17', 1), ('18-44', 2), ('45-64', 3), ('65_plus', 4)) AS b(age_bucket_code, age_bucket_sort)
),
timeline AS ({{death_timeline}})
SELECT d.decade_start, d.decade_label, b.age_bucket_code, CAST(b.age_bucket_sort AS BIGINT) AS age_bucket_sort,
       CAST(coalesce(t.persons_count, 0) AS BIGINT) AS persons_count
FROM decades d, bands b
LEFT JOIN timeline t ON t.decade_year = d.decade_start AND t.age_bucket_code = b.age_bucket_code
ORDER BY d.decade_start, b.age_bucket_sort
