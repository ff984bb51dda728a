-- Person mentions per century of death, and how many have a usable age.
SELECT death_century_end_year AS century_end_year, CAST(count(*) AS BIGINT) AS mentions,
       CAST(sum(CASE WHEN age_effective BETWEEN 0 AND 130 THEN 1 ELSE 0 END) AS BIGINT) AS mentions_with_age
FROM ({{death_periods}}) AS d
GROUP BY death_century_end_year
