-- Person mentions per death decade and age band, ages 0..130.
WITH banded AS (
    SELECT death_decade_year AS decade_year,
        CASE WHEN age_effective <= 17 THEN '0-17' WHEN age_effective <= 44 THEN '18-44'
             WHEN age_effective <= 64 THEN '45-64' ELSE '65_plus' END AS age_bucket_code,
        CASE WHEN age_effective <= 17 THEN 'Dzieci i młodzież (0–17 lat)'
             WHEN age_effective <= 44 THEN 'Dorośli (18–44 lata)'
             WHEN age_effective <= 64 THEN 'Dorośli (45–64 lata)' ELSE 'Seniorzy (65+ lat)' END AS age_bucket_label,
        CASE WHEN age_effective <= 17 THEN 1 WHEN age_effective <= 44 THEN 2
             WHEN age_effective <= 64 THEN 3 ELSE 4 END AS age_bucket_sort
    FROM ({{death_periods}}) AS d
    WHERE age_effective BETWEEN 0 AND 130
)
SELECT decade_year, age_bucket_code, age_bucket_label, CAST(age_bucket_sort AS BIGINT) AS age_bucket_sort,
       CAST(count(*) AS BIGINT) AS persons_count
FROM banded
GROUP BY ALL
ORDER BY decade_year, age_bucket_sort
