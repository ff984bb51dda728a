-- Seven data-quality counts over the person mentions.
WITH p AS ({{persons}})
SELECT 'mentions' AS metric, CAST(count(*) AS BIGINT) AS row_count FROM p
UNION ALL SELECT 'no_birth_year', CAST(count(*) FILTER (WHERE birth_year IS NULL) AS BIGINT) FROM p
UNION ALL SELECT 'no_death_year', CAST(count(*) FILTER (WHERE death_year IS NULL) AS BIGINT) FROM p
UNION ALL SELECT 'death_year_out_of_range',
    CAST(count(*) FILTER (WHERE death_year IS NOT NULL AND death_year NOT BETWEEN 1000 AND 2100) AS BIGINT) FROM p
UNION ALL SELECT 'no_age', CAST(count(*) FILTER (WHERE age_effective IS NULL) AS BIGINT) FROM p
UNION ALL SELECT 'age_out_of_range',
    CAST(count(*) FILTER (WHERE age_effective IS NOT NULL AND age_effective NOT BETWEEN 0 AND 130) AS BIGINT) FROM p
UNION ALL SELECT 'blank_last_name', CAST(count(*) FILTER (WHERE last_name = '') AS BIGINT) FROM p
