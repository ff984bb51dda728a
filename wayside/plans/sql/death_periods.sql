-- Person mentions with a death year in 1000..2100, with decade and century of death.
SELECT record_uid, address, geo_lat, geo_lon, first_name, last_name, maiden_name, birth_year, death_year,
       age, age_calculated, age_effective, add_info,
       (death_year // 10) * 10 AS death_decade_year,
       ((death_year - 1) // 100) * 100 + 100 AS death_century_end_year
FROM ({{persons}}) AS p
WHERE death_year BETWEEN 1000 AND 2100
