-- Count, mean, minimum and maximum of the effective age per death decade.
SELECT death_decade_year AS decade_year, CAST(count(*) AS BIGINT) AS mentions, avg(age_effective) AS mean_age,
       min(age_effective) AS min_age, max(age_effective) AS max_age
FROM ({{death_periods}}) AS d
WHERE age_effective BETWEEN 0 AND 130
GROUP BY death_decade_year
