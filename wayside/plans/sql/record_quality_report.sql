-- App records having each data-quality issue.
WITH i AS ({{_record_issues}})
SELECT 'no_creator' AS issue, CAST(count(*) FILTER (WHERE no_creator) AS BIGINT) AS record_count FROM i
UNION ALL SELECT 'no_type', CAST(count(*) FILTER (WHERE no_type) AS BIGINT) FROM i
UNION ALL SELECT 'bad_type', CAST(count(*) FILTER (WHERE bad_type) AS BIGINT) FROM i
UNION ALL SELECT 'no_coordinates', CAST(count(*) FILTER (WHERE no_coordinates) AS BIGINT) FROM i
UNION ALL SELECT 'coordinates_out_of_range', CAST(count(*) FILTER (WHERE coordinates_out_of_range) AS BIGINT) FROM i
UNION ALL SELECT 'persons_not_array', CAST(count(*) FILTER (WHERE persons_not_array) AS BIGINT) FROM i
UNION ALL SELECT 'no_update_time', CAST(count(*) FILTER (WHERE no_update_time) AS BIGINT) FROM i
UNION ALL SELECT 'update_before_create', CAST(count(*) FILTER (WHERE update_before_create) AS BIGINT) FROM i
