-- Rows of each of the nine published models.
SELECT 'clean_osm' AS model, (SELECT CAST(count(*) AS BIGINT) FROM ({{clean_osm}})) AS row_count
UNION ALL SELECT 'shrines', (SELECT CAST(count(*) AS BIGINT) FROM ({{shrines}}))
UNION ALL SELECT 'persons', (SELECT CAST(count(*) AS BIGINT) FROM ({{persons}}))
UNION ALL SELECT 'death_periods', (SELECT CAST(count(*) AS BIGINT) FROM ({{death_periods}}))
UNION ALL SELECT 'death_timeline', (SELECT CAST(count(*) AS BIGINT) FROM ({{death_timeline}}))
UNION ALL SELECT 'duplicate_candidates', (SELECT CAST(count(*) AS BIGINT) FROM ({{duplicate_candidates}}))
UNION ALL SELECT 'map_pins', (SELECT CAST(count(*) AS BIGINT) FROM ({{map_pins}}))
UNION ALL SELECT 'user_record_stats', (SELECT CAST(count(*) AS BIGINT) FROM ({{user_record_stats}}))
UNION ALL SELECT 'calendar_years', CAST(431 AS BIGINT)
